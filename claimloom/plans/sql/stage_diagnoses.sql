-- uses: live_diagnosis, first_entries
SELECT
    pk, diag_cd, diag_prefix_cd, d.icd_version, recipient_id, primary_diag_ind, release_num,
    ccs_category, chronic_indicator
FROM live_diagnosis d
LEFT JOIN first_entries g ON g.map_name = 'grouper' AND g.code = d.diag_cd AND g.icd_version = d.icd_version
