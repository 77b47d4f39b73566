-- The first copy of every procedure row; nulls sort last.
SELECT * FROM raw_procedure
QUALIFY row_number() OVER (
    PARTITION BY dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt, seq_line_nbr, proc_cd
    ORDER BY release_num, proc_prefix_cd, proc_dt, primary_proc_ind, proc_modifier_cd1, proc_modifier_cd2,
        proc_modifier_cd3, proc_modifier_cd4, icd_version
) = 1
