-- uses: first_adjustments, billed_claims, voids
WITH billed AS (
    SELECT dcn, service_line_nbr, recipient_id, adjudicated_dt, true AS is_billed FROM billed_claims
    UNION SELECT dcn, service_line_nbr, recipient_id, adjudicated_dt, true FROM raw_pharmacy
),
ranked AS (
    SELECT *, rank() OVER (
        PARTITION BY dcn, service_line_nbr, recipient_id, adjudicated_dt, void_ind
        ORDER BY release_num DESC, corrected_net_liability_amt DESC NULLS LAST
    ) AS age
    FROM first_adjustments
)
SELECT
    release_num,
    CASE
        WHEN is_billed IS NULL THEN 'unmatched'
        WHEN void_ind = 'Y' THEN 'void'
        WHEN void_ind <> '' THEN 'ignored'
        WHEN void_release IS NOT NULL THEN 'moot'
        WHEN age = 1 THEN 'in force'
        ELSE 'superseded'
    END AS outcome,
    count(*) AS adjustments,
    coalesce(sum(delta_net_liability_amt), 0)::DECIMAL(23, 2) AS stated_change
FROM ranked
LEFT JOIN billed USING (dcn, service_line_nbr, recipient_id, adjudicated_dt)
LEFT JOIN voids USING (dcn, service_line_nbr, recipient_id, adjudicated_dt)
GROUP BY ALL
