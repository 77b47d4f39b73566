-- The live medical claims with their settled price.
-- uses: billed_claims, voids, corrections
SELECT
    c.*,
    if(is_corrected, corrected_net_liability_amt, billed_price) AS adjusted_price_amt,
    CASE WHEN is_corrected THEN 'correction' WHEN is_placeholder THEN 'placeholder' ELSE 'base' END AS price_rule
FROM billed_claims c
ANTI JOIN voids USING (dcn, service_line_nbr, recipient_id, adjudicated_dt)
LEFT JOIN corrections USING (dcn, service_line_nbr, recipient_id, adjudicated_dt)
