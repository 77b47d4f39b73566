-- uses: live_claims
SELECT
    pk, dcn, service_line_nbr, recipient_id, adjudicated_dt, service_from_dt, service_thru_dt,
    record_id_cd, provider_id, release_num, adjusted_price_amt, price_rule
FROM live_claims
