-- uses: total_claims
SELECT
    (3 - grouping(level1) - grouping(level2) - grouping(level3))::INT AS depth,
    coalesce(level1, 'ALL') AS category1,
    coalesce(level2, 'ALL') AS category2,
    coalesce(level3, 'ALL') AS category3,
    count(*) AS claims,
    count(DISTINCT recipient_id) AS patients,
    coalesce(sum(adjusted_price_amt), 0)::DECIMAL(23, 2) AS cost,
    coalesce(sum(visit), 0)::BIGINT AS visits,
    coalesce(sum(visit_inpatient_days), 0)::BIGINT AS inpatient_days
FROM (
    SELECT
        *,
        coalesce(category1, 'UNCATEGORIZED') AS level1,
        coalesce(category2, 'UNCATEGORIZED') AS level2,
        coalesce(category3, 'UNCATEGORIZED') AS level3
    FROM total_claims
)
GROUP BY ROLLUP (level1, level2, level3)
