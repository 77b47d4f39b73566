-- uses: cohort_evidence, current_release
WITH known AS (
    SELECT DISTINCT group_name FROM code_maps WHERE map_name = 'rules_mental_health' AND group_name IS NOT NULL
)
SELECT recipient_id, group_name, if(is_member, 1, 0) AS flag, (SELECT release_num FROM current_release) AS release_num
FROM (SELECT recipient_id, unnest((SELECT list(group_name) FROM known)) AS group_name FROM patient_roster)
LEFT JOIN (SELECT * FROM cohort_evidence WHERE map_name = 'rules_mental_health') USING (recipient_id, group_name)
