-- uses: live_diagnosis
SELECT recipient_id, diag_cd, icd_version, count(*) AS icd_count FROM live_diagnosis GROUP BY ALL
