-- The first copy of every revenue line; nulls sort last.
SELECT * FROM raw_revenue_codes
QUALIFY row_number() OVER (
    PARTITION BY dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt, seq_line_nbr, revenue_cd
    ORDER BY release_num, revenue_hcpcs_cd, revenue_hcpcs_mod1_cd, revenue_hcpcs_mod2_cd, revenue_hcpcs_mod3_cd,
        revenue_hcpcs_mod4_cd, ndc_number1, ndc_quantity1, ndc_number2, ndc_quantity2, ndc_number3, ndc_quantity3,
        revenue_non_covered_charge_amt, revenue_total_charge_amt, eapg_cd, eapg_type_cd, eapg_catg_cd
) = 1
