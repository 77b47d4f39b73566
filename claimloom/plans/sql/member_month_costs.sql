-- uses: diagnose_patients, total_claims, current_release
WITH member_months AS (
    SELECT recipient_id, diagnosis_category, unnest(generate_series(
        date_trunc('month', initial_enrollment_date), (SELECT as_of FROM current_release), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM patient_roster JOIN diagnose_patients USING (recipient_id)
)
SELECT
    diagnosis_category,
    month_start,
    count(DISTINCT m.recipient_id) AS members,
    count(DISTINCT f.recipient_id) AS active_members,
    coalesce(sum(adjusted_price_amt), 0)::DECIMAL(23, 2) AS cost,
    cost / members AS cost_per_member
FROM member_months m
LEFT JOIN total_claims f ON f.recipient_id = m.recipient_id AND date_trunc('month', service_from_dt) = month_start
GROUP BY diagnosis_category, month_start
