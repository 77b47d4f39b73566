-- uses: parsed_main_claims, parsed_pharmacy
WITH stored AS (
    SELECT
        'main_claims' AS feed,
        pk AS number,
        (dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt) AS claim
    FROM raw_main_claims
    UNION ALL SELECT 'pharmacy', id, (dcn, service_line_nbr, 'N', recipient_id, adjudicated_dt) FROM raw_pharmacy
),
delivered AS (
    SELECT *, (dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt) AS claim
    FROM (
        SELECT 'main_claims' AS feed, * FROM parsed_main_claims
        UNION ALL BY NAME SELECT 'pharmacy' AS feed, 'N' AS rejection_status_cd, * FROM parsed_pharmacy
    )
    QUALIFY row_number() OVER (PARTITION BY feed, claim ORDER BY release_num, line_id) = 1
)
SELECT
    line_id, feed, release_num, dcn, recipient_id,
    (SELECT coalesce(max(number), 0) FROM stored s WHERE s.feed = d.feed) + row_number() OVER (
        PARTITION BY feed
        ORDER BY release_num, dcn, service_line_nbr, rejection_status_cd, recipient_id, adjudicated_dt NULLS FIRST
    ) AS new_number
FROM delivered d
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.feed = d.feed AND s.claim IS NOT DISTINCT FROM d.claim)
