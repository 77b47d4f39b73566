-- The counts and tier at every known anchor date.
-- uses: utilization_counts
SELECT
    *,
    CASE
        WHEN ed_days + ip_days = 0 THEN 'Low'
        WHEN ed_days BETWEEN 1 AND 3 OR ip_days = 1 THEN 'Medium'
        ELSE 'High'
    END AS tier
FROM utilization_counts
