-- The first copy of every claim header.
SELECT * FROM raw_main_claims
QUALIFY row_number() OVER (
    PARTITION BY dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt
    ORDER BY release_num, pk
) = 1
