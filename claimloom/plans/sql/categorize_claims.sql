-- uses: live_claims, categorize_professional, categorize_outpatient, categorize_inpatient
WITH chosen AS (
    SELECT * FROM (
        SELECT 1 AS choice, *, 0 AS service_count, 0 AS procedure_count, 0 AS visit_inpatient_days
        FROM categorize_professional
        UNION ALL BY NAME SELECT 2 AS choice, *, 0 AS procedure_count, 0 AS visit_inpatient_days
        FROM categorize_outpatient
        UNION ALL BY NAME SELECT 3 AS choice, * FROM categorize_inpatient
    )
    QUALIFY choice = min(choice) OVER (PARTITION BY pk)
)
SELECT
    pk, recipient_id, service_from_dt, category1, category2, category3, report_category, visit,
    service_count, procedure_count, visit_inpatient_days, 1 AS encounter
FROM live_claims LEFT JOIN chosen USING (pk)
