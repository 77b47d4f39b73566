-- The correction that counts for each corrected claim or fill.
-- uses: first_adjustments
SELECT dcn, service_line_nbr, recipient_id, adjudicated_dt, true AS is_corrected, corrected_net_liability_amt
FROM first_adjustments
WHERE void_ind = ''
QUALIFY row_number() OVER (
    PARTITION BY dcn, service_line_nbr, recipient_id, adjudicated_dt
    ORDER BY release_num DESC, corrected_net_liability_amt DESC NULLS LAST
) = 1
