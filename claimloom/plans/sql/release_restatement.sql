-- uses: billed_claims, first_fills, first_adjustments, voids, live_claims, live_fills, current_release
WITH earlier_records AS (
    SELECT * FROM (
        SELECT * FROM billed_claims
        UNION ALL BY NAME
        SELECT
            *,
            -id AS pk,
            if(net_liability_amt + encounter_price_amt IS NULL, NULL, greatest(net_liability_amt, encounter_price_amt))
                AS billed_price
        FROM first_fills
    )
    WHERE release_num < (SELECT release_num FROM current_release)
),
earlier_adjustments AS (SELECT * FROM first_adjustments WHERE release_num < (SELECT release_num FROM current_release)),
old_state AS (
    SELECT pk, service_from_dt, coalesce(if(void_ind = '', corrected_net_liability_amt, billed_price), 0) AS old_price
    FROM earlier_records
    ANTI JOIN (SELECT * FROM earlier_adjustments WHERE void_ind = 'Y')
        USING (dcn, service_line_nbr, recipient_id, adjudicated_dt)
    LEFT JOIN (SELECT * FROM earlier_adjustments WHERE void_ind = '') a
        USING (dcn, service_line_nbr, recipient_id, adjudicated_dt)
    QUALIFY row_number() OVER (
        PARTITION BY pk ORDER BY a.release_num DESC, corrected_net_liability_amt DESC NULLS LAST
    ) = 1
),
new_state AS (
    SELECT pk, service_from_dt, coalesce(adjusted_price_amt, 0) AS new_price FROM live_claims
    UNION ALL SELECT -id, service_from_dt, coalesce(adjusted_price_amt, 0) FROM live_fills
)
SELECT
    if(pk > 0, 'medical', 'pharmacy') AS claim_type,
    date_trunc('month', coalesce(o.service_from_dt, n.service_from_dt))::DATE AS service_month,
    coalesce(sum(old_price), 0)::DECIMAL(23, 2) AS cost_before,
    count(*) FILTER (old_price IS NULL) AS added_count,
    coalesce(sum(new_price) FILTER (old_price IS NULL), 0)::DECIMAL(23, 2) AS added_cost,
    count(*) FILTER (new_price IS NULL) AS voided_count,
    coalesce(sum(old_price) FILTER (new_price IS NULL), 0)::DECIMAL(23, 2) AS voided_cost,
    coalesce(sum(new_price - old_price), 0)::DECIMAL(23, 2) AS repriced_cost,
    coalesce(sum(new_price), 0)::DECIMAL(23, 2) AS cost_after
FROM old_state o FULL JOIN new_state n USING (pk)
GROUP BY ALL
