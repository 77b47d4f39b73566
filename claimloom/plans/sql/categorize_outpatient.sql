-- uses: live_claims, live_institutional, outpatient_line_categories, report_map
WITH top_lines AS (
    SELECT pk, category2, category3, count(*) OVER (PARTITION BY pk) AS lines
    FROM outpatient_line_categories
    QUALIFY row_number() OVER (PARTITION BY pk ORDER BY category2_rank, category3_rank, category3, category2) = 1
),
classified AS (
    SELECT
        pk,
        'OUTPATIENT' AS category1,
        coalesce(category2, 'UNCLASSIFIED') AS category2,
        coalesce(category3, 'UNCLASSIFIED') AS category3,
        if(lines = 1, 1, coalesce(lines, 0) - 1)::INT AS service_count
    FROM live_claims LEFT JOIN top_lines USING (pk)
    WHERE record_id_cd = 'O' AND pk IN (SELECT pk FROM live_institutional)
)
SELECT pk, category1, category2, category3, report_category, visit, service_count
FROM classified LEFT JOIN report_map USING (category1, category2, category3)
