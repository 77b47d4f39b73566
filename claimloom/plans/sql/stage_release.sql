-- uses: billed_claims, voids, first_diagnosis, first_institutional, first_nips, first_procedure, first_revenue_codes
WITH candidates AS (
    SELECT 'stage_main_claims' AS table_name, * EXCLUDE (pk) FROM billed_claims
    UNION ALL BY NAME SELECT 'stage_diagnosis' AS table_name, * FROM first_diagnosis
    UNION ALL BY NAME SELECT 'stage_institutional' AS table_name, * FROM first_institutional
    UNION ALL BY NAME SELECT 'stage_nips' AS table_name, * FROM first_nips
    UNION ALL BY NAME SELECT 'stage_procedure' AS table_name, * FROM first_procedure
    UNION ALL BY NAME SELECT 'stage_revenue_codes' AS table_name, * FROM first_revenue_codes
),
staged AS (
    SELECT table_name, c.release_num, void_release
    FROM candidates d
    JOIN billed_claims c USING (dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt)
    LEFT JOIN voids USING (dcn, service_line_nbr, recipient_id, adjudicated_dt)
    WHERE d.release_num <= c.release_num
),
changes AS (
    SELECT release_num, table_name, 'Insert' AS change_type, 1 AS one FROM staged
    UNION ALL
    SELECT greatest(release_num, void_release), table_name, 'Delete', 1 FROM staged WHERE void_release IS NOT NULL
),
counters AS (
    SELECT release_num, 'stage_' || feed AS table_name, unnest(['Insert', 'Delete']) AS change_type
    FROM (
        SELECT release_num, unnest(['main_claims', 'diagnosis', 'institutional', 'nips', 'procedure', 'revenue_codes'])
            AS feed
        FROM (SELECT release_num FROM raw_main_claims UNION SELECT release_num FROM raw_adjustments)
    )
)
SELECT release_num, table_name, change_type, count(one) AS nrows
FROM counters LEFT JOIN changes USING (release_num, table_name, change_type)
GROUP BY ALL
