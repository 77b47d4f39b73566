SELECT
    recipient_id, dcn, service_line_nbr, rejection_status_cd, service_from_dt, service_thru_dt,
    national_drug_cd, drug_quan_allow, net_liability_amt, release_num
FROM (SELECT * FROM raw_main_claims UNION ALL BY NAME SELECT * FROM raw_pharmacy)
