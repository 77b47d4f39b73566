-- The live revenue lines, with their claim's number.
-- uses: first_revenue_codes, live_claims
SELECT pk, d.*
FROM first_revenue_codes d
JOIN live_claims c USING (dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt)
WHERE d.release_num <= c.release_num
