-- uses: live_fills
SELECT
    id, dcn, service_line_nbr, recipient_id, adjudicated_dt, service_from_dt,
    national_drug_cd, drug_days_supply_nbr, release_num, adjusted_price_amt, price_rule
FROM live_fills
