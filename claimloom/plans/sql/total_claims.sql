-- uses: live_claims, live_fills, categorize_claims, fact_exclusions
SELECT
    pk, f.recipient_id,
    if(r.recipient_id IS NULL, 0, floor((service_from_dt - program_date) / 30))::INT AS month_window,
    dcn, service_line_nbr, service_from_dt, service_thru_dt, category1, category2, category3, report_category,
    adjusted_price_amt, visit, service_count, procedure_count, encounter, visit_inpatient_days,
    0 AS prematurity_flag, release_num
FROM (
    SELECT c.*, dcn, service_line_nbr, service_thru_dt, adjusted_price_amt, release_num
    FROM categorize_claims c JOIN live_claims USING (pk)
    UNION ALL
    SELECT
        -id, recipient_id, service_from_dt, 'PHARMACY', 'PHARMACY', 'PHARMACY', 'PHARMACY', 0, 0, 0, 0, 0,
        dcn, service_line_nbr, service_from_dt, adjusted_price_amt, release_num
    FROM live_fills
) f
LEFT JOIN patient_roster r ON r.recipient_id = f.recipient_id
WHERE pk NOT IN (SELECT pk FROM fact_exclusions)
