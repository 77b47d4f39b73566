-- The live diagnosis rows, with their claim's number.
-- uses: first_diagnosis, live_claims
SELECT pk, d.*
FROM first_diagnosis d
JOIN live_claims c USING (dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt)
WHERE d.release_num <= c.release_num
