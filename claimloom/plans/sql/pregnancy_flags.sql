-- uses: cohort_evidence, current_release
SELECT
    *,
    if(antenatal_care + delivery + abortive > 0 AND program_age > 10 AND gender = 'Female', 1, 0) AS preg_flag,
    (SELECT release_num FROM current_release) AS release_num
FROM (
    SELECT
        r.recipient_id, program_age, gender, program_date,
        count(*) FILTER (group_name = 'Antenatal_care')::INT AS antenatal_care,
        count(*) FILTER (group_name = 'Delivery')::INT AS delivery,
        count(*) FILTER (group_name = 'Abortive')::INT AS abortive
    FROM patient_roster r
    LEFT JOIN cohort_evidence e ON e.recipient_id = r.recipient_id AND map_name = 'rules_pregnancy' AND is_member
    GROUP BY ALL
)
