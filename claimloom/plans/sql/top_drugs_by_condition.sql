-- uses: live_fills, diagnose_patients
SELECT
    diagnosis_category,
    national_drug_cd,
    (row_number() OVER (PARTITION BY diagnosis_category ORDER BY cost DESC, national_drug_cd))::INT AS cost_rank,
    fills,
    patients,
    cost,
    cost / nullif(sum(cost) OVER (PARTITION BY diagnosis_category), 0) AS cost_share
FROM (
    SELECT
        diagnosis_category, national_drug_cd, count(*) AS fills, count(DISTINCT recipient_id) AS patients,
        coalesce(sum(adjusted_price_amt), 0)::DECIMAL(23, 2) AS cost
    FROM live_fills JOIN diagnose_patients USING (recipient_id)
    WHERE national_drug_cd <> ''
    GROUP BY ALL
)
QUALIFY cost_rank <= 10
