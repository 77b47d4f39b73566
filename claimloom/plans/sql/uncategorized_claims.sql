-- uses: live_claims, live_institutional, live_nips, live_procedure, linked_rows
WITH pending AS (
    SELECT pk, recipient_id, record_id_cd, release_num, adjusted_price_amt, CASE
        WHEN record_id_cd IN ('I', 'O') THEN 'institutional'
        WHEN pk NOT IN (SELECT pk FROM live_nips) THEN 'nips'
        ELSE 'procedure'
    END AS missing_detail
    FROM live_claims
    WHERE NOT (pk IN (SELECT pk FROM live_nips) AND pk IN (SELECT pk FROM live_procedure))
        AND NOT (record_id_cd IN ('I', 'O') AND pk IN (SELECT pk FROM live_institutional))
)
SELECT p.*, min(l.release_num) AS late_release
FROM pending p LEFT JOIN linked_rows l ON l.pk = p.pk AND l.table_name = 'raw_' || missing_detail
GROUP BY ALL
