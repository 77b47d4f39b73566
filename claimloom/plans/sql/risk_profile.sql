-- uses: anchor_tiers, current_release
SELECT
    recipient_id,
    (SELECT release_num FROM current_release) AS release_num,
    max(tier) FILTER (anchor = 'Current') AS current_risk,
    max(tier) FILTER (anchor = 'Engagement') AS engagement_risk,
    max(tier) FILTER (anchor = 'Enrollment') AS enrollment_risk,
    max(tier) FILTER (anchor = 'Randomization') AS randomization_risk,
    max(tier) FILTER (anchor = 'Program') AS program_risk
FROM patient_roster LEFT JOIN anchor_tiers USING (recipient_id)
GROUP BY recipient_id
