-- The first copy of every professional detail row; nulls sort last.
SELECT * FROM raw_nips
QUALIFY row_number() OVER (
    PARTITION BY dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt
    ORDER BY release_num, place_of_service_cd, referring_practitioner_id, originating_place_cd,
        destination_place_cd, allowed_units_quan, total_units_quan, special_physician_npi, seq_line_nbr
) = 1
