-- uses: live_claims
SELECT
    *,
    (sum(cost) OVER (PARTITION BY service_month ORDER BY lag_months))::DECIMAL(23, 2) AS cumulative_cost,
    cumulative_cost / nullif(sum(cost) OVER (PARTITION BY service_month), 0) AS completion
FROM (
    SELECT
        date_trunc('month', service_from_dt)::DATE AS service_month,
        date_diff('month', service_from_dt, release_date)::INT AS lag_months,
        count(*) AS claims,
        coalesce(sum(adjusted_price_amt), 0)::DECIMAL(23, 2) AS cost
    FROM live_claims JOIN release_calendar USING (release_num)
    WHERE service_from_dt IS NOT NULL
    GROUP BY ALL
)
