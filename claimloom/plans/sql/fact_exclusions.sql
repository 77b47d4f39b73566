-- uses: live_claims, live_fills, diagnose_patients
SELECT
    pk, recipient_id, service_from_dt, adjusted_price_amt,
    CASE
        WHEN pk > 0 AND prematurity = 1 AND service_from_dt <= dob + 90 THEN 'newborn'
        WHEN service_from_dt < release_date - INTERVAL 24 MONTH THEN 'retention'
    END AS reason,
    if(reason = 'newborn', dob + 90, release_date - INTERVAL 24 MONTH)::DATE AS limit_date
FROM (
    SELECT pk, recipient_id, service_from_dt, adjusted_price_amt FROM live_claims
    UNION ALL SELECT -id, recipient_id, service_from_dt, adjusted_price_amt FROM live_fills
)
JOIN patient_roster USING (recipient_id)
JOIN diagnose_patients USING (recipient_id)
LEFT JOIN release_calendar c ON c.release_num = initial_release
WHERE reason IS NOT NULL
