-- uses: live_claims, live_institutional, live_procedure, live_revenue_codes, report_map
WITH facilities AS (
    SELECT pk, service_from_dt, service_thru_dt, 'INPATIENT' AS category1, CASE
        WHEN regexp_full_match(ub_type_of_bill_cd, '1[12][1-9]') THEN 'INPATIENT'
        WHEN regexp_full_match(ub_type_of_bill_cd, '2[1-8][1-9]') THEN 'SNF'
        WHEN regexp_full_match(ub_type_of_bill_cd, '8[12][1-9]') THEN 'HOSPICE'
        ELSE 'OTHER'
    END AS category2
    FROM live_claims JOIN live_institutional USING (pk)
    WHERE record_id_cd = 'I'
),
emergencies AS (
    SELECT pk FROM live_revenue_codes WHERE revenue_cd IN ('0450', '0451', '0452', '0456', '0459', '0981')
),
classified AS (
    SELECT *, if(pk IN (SELECT pk FROM emergencies), 'EMERGENCY', category2) || '_IP' AS category3 FROM facilities
)
SELECT
    pk, category1, category2, category3, report_category, visit,
    (SELECT count(*) FROM live_revenue_codes r WHERE r.pk = c.pk AND revenue_cd <> '0001')::INT AS service_count,
    (SELECT count(*) FROM live_procedure p WHERE p.pk = c.pk)::INT AS procedure_count,
    (service_thru_dt - service_from_dt + 1)::INT AS visit_inpatient_days
FROM classified c LEFT JOIN report_map USING (category1, category2, category3)
