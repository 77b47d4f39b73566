-- uses: live_nips, live_procedure, first_entries, report_map
WITH lead_procedure AS (
    SELECT pk, proc_cd FROM live_procedure
    QUALIFY row_number() OVER (
        PARTITION BY pk
        ORDER BY if(regexp_full_match(seq_line_nbr, '[0-9]+'), seq_line_nbr, NULL)::INT NULLS LAST, proc_cd
    ) = 1
),
services AS (
    SELECT pk, proc_cd, place_of_service_cd, 'NIPS' AS category1, coalesce(m.category2, 'OTHER') AS category2
    FROM live_nips
    JOIN lead_procedure USING (pk)
    LEFT JOIN first_entries m ON m.map_name = 'procedure' AND m.code = proc_cd
),
classified AS (
    SELECT *, CASE
        WHEN category2 = 'OUTPATIENT_VISIT' THEN CASE
            WHEN regexp_full_match(proc_cd, '9944[1-9]|G042[5-7]') THEN 'TELEPHONE_VISIT'
            WHEN place_of_service_cd = 'A' THEN 'OFFICE_VISIT'
            WHEN place_of_service_cd = 'C' THEN 'HOSPITAL_OUTPATIENT_VISIT'
            WHEN place_of_service_cd = 'F' THEN 'RURAL_HEALTH_CLINIC_VISIT'
            WHEN place_of_service_cd = 'K' THEN 'HOME_VISIT'
            ELSE 'OTHER_OUTPATIENT_VISIT' END
        WHEN category2 = 'CONSULTATION' THEN CASE place_of_service_cd
            WHEN 'A' THEN 'OFFICE_CONSULT'
            WHEN 'B' THEN 'INPATIENT_CONSULT'
            WHEN 'C' THEN 'OUTPATIENT_CONSULT'
            ELSE 'OTHER_CONSULT' END
        WHEN category2 = 'MENTAL_COMMUNITY_HEALTH'
            THEN if(proc_cd LIKE 'H%', 'COMMUNITY_HEALTH_PROF', 'MENTAL_HEALTH_PROF')
        WHEN category2 IN ('EMERGENCY', 'IMMUNIZATION', 'INPATIENT', 'LABORATORY', 'OTHER', 'RADIOLOGY', 'SURGERY')
            THEN category2 || '_PROF'
        ELSE category2
    END AS category3
    FROM services
)
SELECT * FROM classified LEFT JOIN report_map USING (category1, category2, category3)
