-- uses: parsed_immunization, parsed_lead_tests, parsed_recipient_flags
SELECT
    recipient_id, coalesce(doses, 0) AS vaccine_doses, last_vaccine_dt,
    coalesce(tests, 0) AS lead_tests, highest_lead_level, coalesce(markers, '') AS flags
FROM patient_roster
LEFT JOIN (
    SELECT recipient_id, count(DISTINCT (immn_dt, immn_typ)) AS doses, max(immn_dt) AS last_vaccine_dt
    FROM parsed_immunization WHERE immn_dt IS NOT NULL GROUP BY ALL
) USING (recipient_id)
LEFT JOIN (
    SELECT recipient_id, count(DISTINCT nullif(lab_number, '')) AS tests, max(CASE
        WHEN regexp_full_match(confirm_level, '[0-9]+') THEN confirm_level
        WHEN regexp_full_match(test_result, '[0-9]+') THEN test_result
    END::INT) AS highest_lead_level
    FROM parsed_lead_tests GROUP BY ALL
) USING (recipient_id)
LEFT JOIN (
    SELECT recipient_id, string_agg(DISTINCT recipient_flag_cd, ',' ORDER BY recipient_flag_cd) AS markers
    FROM parsed_recipient_flags WHERE recipient_flag_cd <> '' GROUP BY ALL
) USING (recipient_id)
