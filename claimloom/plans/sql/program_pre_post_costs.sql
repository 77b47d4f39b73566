-- uses: patient_snapshot, total_claims, current_release
SELECT
    diagnosis_category, program_risk, engaged, count(*) AS patients,
    sum(pre)::DECIMAL(23, 2) AS pre_cost, sum(post)::DECIMAL(23, 2) AS post_cost,
    sum(post - pre)::DOUBLE / count(*) AS mean_change, median((post - pre)::DECIMAL(30, 3))::DOUBLE AS median_change
FROM (
    SELECT
        recipient_id, diagnosis_category, program_risk, engagement_date IS NOT NULL AS engaged,
        coalesce(sum(adjusted_price_amt) FILTER (month_window BETWEEN -12 AND -1), 0) AS pre,
        coalesce(sum(adjusted_price_amt) FILTER (month_window BETWEEN 0 AND 11), 0) AS post
    FROM patient_snapshot LEFT JOIN total_claims USING (recipient_id)
    WHERE program_date + 359 <= (SELECT as_of FROM current_release)
    GROUP BY ALL
)
GROUP BY ALL
