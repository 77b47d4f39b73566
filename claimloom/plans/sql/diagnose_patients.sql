-- uses: cohort_evidence, live_diagnosis, current_release
WITH flags AS (
    SELECT
        r.recipient_id, program_age, gender, program_date,
        count(*) FILTER (group_name = 'Asthma')::INT AS asthma,
        count(*) FILTER (group_name = 'Diabetes')::INT AS diabetes,
        count(*) FILTER (group_name = 'Brain_Injury')::INT AS brain_injury,
        count(*) FILTER (group_name = 'Epilepsy')::INT AS epilepsy,
        count(*) FILTER (group_name = 'Prematurity' AND coalesce(program_age, 0) <= 3)::INT AS prematurity,
        count(*) FILTER (group_name = 'SCD')::INT AS scd
    FROM patient_roster r
    LEFT JOIN cohort_evidence e ON e.recipient_id = r.recipient_id AND map_name = 'rules_primary' AND is_member
    GROUP BY r.recipient_id, program_age, gender, program_date
),
listed AS (
    SELECT *, if(recipient_id IN (SELECT recipient_id FROM live_diagnosis), '1', '0') AS icd_list FROM flags
)
SELECT
    *,
    CASE
        WHEN icd_list = '0' THEN 'NA'
        WHEN scd = 1 THEN 'SCD'
        WHEN prematurity = 1 THEN 'Prematurity'
        WHEN epilepsy + brain_injury > 0 THEN 'Neurological'
        WHEN diabetes = 1 THEN 'Diabetes'
        WHEN asthma = 1 THEN 'Asthma'
        ELSE 'Other'
    END AS diagnosis_category,
    (SELECT release_num FROM current_release) AS release_num
FROM listed
