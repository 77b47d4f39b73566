-- uses: diagnose_patients, total_claims
SELECT
    *,
    row_number() OVER by_cost AS cost_rank,
    sum(cost) OVER by_cost / nullif(sum(cost) OVER (PARTITION BY service_year), 0) AS cumulative_share
FROM (
    SELECT
        year(service_from_dt)::INT AS service_year, recipient_id, diagnosis_category,
        coalesce(sum(adjusted_price_amt), 0)::DECIMAL(23, 2) AS cost
    FROM total_claims JOIN diagnose_patients USING (recipient_id)
    WHERE service_from_dt IS NOT NULL
    GROUP BY ALL
)
WINDOW by_cost AS (PARTITION BY service_year ORDER BY cost DESC, recipient_id)
QUALIFY cost_rank <= ceil(count(*) OVER (PARTITION BY service_year) / 20)
