-- Every detail row and adjustment with the first copy of its header, if there is one.
-- uses: first_headers
SELECT
    table_name, dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt,
    d.release_num, pk, h.release_num AS header_release
FROM (
    SELECT 'raw_diagnosis' AS table_name, * FROM raw_diagnosis
    UNION ALL BY NAME SELECT 'raw_institutional' AS table_name, * FROM raw_institutional
    UNION ALL BY NAME SELECT 'raw_nips' AS table_name, * FROM raw_nips
    UNION ALL BY NAME SELECT 'raw_procedure' AS table_name, * FROM raw_procedure
    UNION ALL BY NAME SELECT 'raw_revenue_codes' AS table_name, * FROM raw_revenue_codes
    UNION ALL BY NAME SELECT 'raw_adjustments' AS table_name, 'N' AS rejection_status_cd, * FROM raw_adjustments
) d
LEFT JOIN first_headers h USING (dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt)
