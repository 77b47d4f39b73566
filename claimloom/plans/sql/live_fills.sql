-- The live drug claims with their settled price.
-- uses: first_fills, voids, corrections
SELECT
    f.*,
    CASE
        WHEN is_corrected THEN corrected_net_liability_amt
        WHEN net_liability_amt + encounter_price_amt IS NOT NULL THEN greatest(net_liability_amt, encounter_price_amt)
    END AS adjusted_price_amt,
    if(is_corrected, 'correction', 'base') AS price_rule
FROM first_fills f
ANTI JOIN voids USING (dcn, service_line_nbr, recipient_id, adjudicated_dt)
LEFT JOIN corrections USING (dcn, service_line_nbr, recipient_id, adjudicated_dt)
