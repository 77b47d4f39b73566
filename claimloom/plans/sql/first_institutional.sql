-- The first copy of every facility detail row; nulls sort last.
SELECT * FROM raw_institutional
QUALIFY row_number() OVER (
    PARTITION BY dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt
    ORDER BY release_num, bill_type_frequency_cd, admission_source_cd, admission_type_cd, drg_group_cd,
        pricing_cd, admission_dt, discharge_dt, patient_status_cd, provider_drg_assigned_cd, ub_type_of_bill_cd,
        outpatient_apl_grp, apl_proc_group_cd, grouper_version_nbr, soi_cd, inpatient_admissions, covered_days,
        admission_diag_cd, icd_version
) = 1
