-- uses: anchor_tiers, diagnose_patients
SELECT
    diagnosis_category,
    tier AS program_risk,
    if(ed_days > 3 OR ip_days > 1, 'High', tier) AS high_first_risk,
    count(*) AS patients,
    count(*) / sum(count(*)) OVER (PARTITION BY diagnosis_category) AS share
FROM anchor_tiers JOIN diagnose_patients USING (recipient_id)
WHERE anchor = 'Program'
GROUP BY diagnosis_category, program_risk, high_first_risk
