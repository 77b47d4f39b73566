-- uses: categorize_claims, live_claims
SELECT c.recipient_id, c.service_from_dt, if(category1 = 'INPATIENT', 'IP', 'ED') AS event_type, pk, service_thru_dt
FROM categorize_claims c JOIN live_claims USING (pk)
WHERE c.service_from_dt IS NOT NULL
    AND (category1 = 'INPATIENT' OR (category1 = 'OUTPATIENT' AND report_category = 'ED'))
QUALIFY row_number() OVER (PARTITION BY c.recipient_id, c.service_from_dt ORDER BY event_type DESC, pk) = 1
