-- uses: linked_rows, live_claims
SELECT
    table_name,
    release_num,
    count(listed) AS kept_rows,
    count(*) - count(pk) AS unlinked_rows,
    count(pk) - count(listed) AS unlisted_rows
FROM linked_rows
LEFT JOIN (SELECT pk, true AS listed FROM live_claims SEMI JOIN patient_roster USING (recipient_id)) USING (pk)
WHERE table_name <> 'raw_adjustments'
GROUP BY ALL
