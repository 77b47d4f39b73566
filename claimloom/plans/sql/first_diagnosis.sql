-- The first copy of every diagnosis row; nulls sort last.
SELECT * FROM raw_diagnosis
QUALIFY row_number() OVER (
    PARTITION BY dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt,
        diag_cd, diag_prefix_cd, icd_version
    ORDER BY release_num, primary_diag_ind, trauma_ind, poa_claim_cd
) = 1
