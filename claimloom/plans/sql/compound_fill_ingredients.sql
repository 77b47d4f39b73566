-- uses: first_compound_drugs_lines, parsed_pharmacy
WITH fills AS (
    SELECT dcn, service_line_nbr, recipient_id, adjudicated_dt, min(release_num) AS fill_release
    FROM (SELECT * FROM raw_pharmacy UNION ALL BY NAME SELECT * FROM parsed_pharmacy)
    GROUP BY ALL
)
SELECT
    dcn, service_line_nbr, recipient_id, adjudicated_dt, count(*) AS ingredients,
    sum(ingr_quan)::DECIMAL(24, 3) AS quantity, min(release_num) AS release_num,
    fill_release, fill_release IS NOT NULL AS has_fill
FROM first_compound_drugs_lines LEFT JOIN fills USING (dcn, service_line_nbr, recipient_id, adjudicated_dt)
GROUP BY ALL
