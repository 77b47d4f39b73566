-- The first copy of every drug claim.
SELECT * FROM raw_pharmacy
QUALIFY row_number() OVER (
    PARTITION BY dcn, service_line_nbr, recipient_id, adjudicated_dt ORDER BY release_num, id
) = 1
