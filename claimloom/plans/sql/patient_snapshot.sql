-- uses: diagnose_patients, pregnancy_flags, risk_profile
SELECT
    r.*, release_num, asthma, diabetes, brain_injury, epilepsy, prematurity, scd, diagnosis_category, preg_flag,
    current_risk, engagement_risk, enrollment_risk, randomization_risk, program_risk
FROM patient_roster r
JOIN diagnose_patients USING (recipient_id)
JOIN (SELECT recipient_id, preg_flag FROM pregnancy_flags) USING (recipient_id)
JOIN (SELECT * EXCLUDE (release_num) FROM risk_profile) USING (recipient_id)
