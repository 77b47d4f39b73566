-- The voided claims and fills, with the release of their first void.
SELECT dcn, service_line_nbr, recipient_id, adjudicated_dt, min(release_num) AS void_release
FROM raw_adjustments
WHERE void_ind = 'Y'
GROUP BY ALL
