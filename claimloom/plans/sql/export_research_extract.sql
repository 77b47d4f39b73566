-- The extract for the secret 'demo-secret' and groups of at least 11.
-- uses: total_claims, patient_snapshot
WITH facts AS (
    SELECT
        recipient_id, diagnosis_category, if(gender IN ('Female', 'Male'), gender, 'Unknown') AS gender,
        (floor(program_age / 5) * 5)::INT AS age_band, program_risk, engagement_date IS NOT NULL AS engaged,
        (service_from_dt - program_date)::INT AS service_day,
        report_category, adjusted_price_amt, visit, visit_inpatient_days
    FROM total_claims JOIN patient_snapshot USING (recipient_id)
    WHERE month_window IS NOT NULL
),
judged AS (
    SELECT *, count(DISTINCT recipient_id) OVER (PARTITION BY diagnosis_category, gender, age_band) < 11 AS masked
    FROM facts
)
SELECT sha256('demo-secret:' || recipient_id) AS study_id, * EXCLUDE (recipient_id) REPLACE (
    if(masked, NULL, diagnosis_category) AS diagnosis_category,
    if(masked, NULL, gender) AS gender,
    if(masked, NULL, age_band) AS age_band
)
FROM judged
