-- uses: live_diagnosis, live_procedure, live_revenue_codes
SELECT
    map_name, code, icd_version, count(*) AS row_count, count(DISTINCT recipient_id) AS patients,
    min(release_num) AS first_release, max(release_num) AS last_release
FROM (
    SELECT 'grouper' AS map_name, diag_cd AS code, icd_version, recipient_id, release_num FROM live_diagnosis
    UNION ALL SELECT 'procedure', proc_cd, '', recipient_id, release_num FROM live_procedure
    UNION ALL SELECT 'revenue', revenue_cd, '', recipient_id, release_num
    FROM live_revenue_codes WHERE revenue_cd <> '0001'
) used
WHERE NOT EXISTS (
    SELECT 1 FROM code_maps m
    WHERE m.map_name = used.map_name AND m.code = used.code
        AND if(m.map_name = 'grouper', m.icd_version, '') = used.icd_version
)
GROUP BY ALL
