-- Every known anchor date of every roster patient, with the start of its lookback.
-- uses: current_release
SELECT *, (anchor_date - INTERVAL 12 MONTH)::DATE AS window_start
FROM (
    SELECT recipient_id, 'Current' AS anchor, (SELECT as_of FROM current_release) AS anchor_date FROM patient_roster
    UNION ALL SELECT recipient_id, 'Engagement', engagement_date FROM patient_roster
    UNION ALL SELECT recipient_id, 'Enrollment', initial_enrollment_date FROM patient_roster
    UNION ALL SELECT recipient_id, 'Randomization', randomization_date FROM patient_roster
    UNION ALL SELECT recipient_id, 'Program', program_date FROM patient_roster
)
WHERE anchor_date IS NOT NULL
