-- uses: total_claims
WITH windows AS (
    SELECT recipient_id, unnest(generate_series(min(month_window), max(month_window)))::INT AS month_window
    FROM total_claims SEMI JOIN patient_roster USING (recipient_id)
    GROUP BY recipient_id
),
sums AS (
    SELECT
        recipient_id,
        month_window,
        coalesce(sum(adjusted_price_amt) FILTER (pk > 0), 0)::DECIMAL(23, 2) AS medical_cost,
        coalesce(sum(adjusted_price_amt) FILTER (pk < 0), 0)::DECIMAL(23, 2) AS pharmacy_cost,
        coalesce(sum(visit), 0)::BIGINT AS visits,
        coalesce(sum(visit_inpatient_days), 0)::BIGINT AS inpatient_days
    FROM windows LEFT JOIN total_claims USING (recipient_id, month_window)
    GROUP BY ALL
)
SELECT *, (sum(medical_cost + pharmacy_cost) OVER last_year)::DECIMAL(23, 2) AS trailing_cost
FROM sums
WINDOW last_year AS (PARTITION BY recipient_id ORDER BY month_window RANGE 11 PRECEDING)
