-- Walks through each patient's fills one at a time; days are counted from 1970.
-- uses: live_fills
WITH RECURSIVE supplies AS (
    SELECT
        recipient_id, drug_specific_therapeutic_class_cd AS drug_class, service_from_dt,
        service_from_dt - DATE '1970-01-01' AS filled_on, drug_days_supply_nbr AS supply,
        row_number() OVER (PARTITION BY recipient_id, drug_class ORDER BY service_from_dt, id) AS step
    FROM live_fills
    WHERE service_from_dt IS NOT NULL AND supply > 0 AND drug_class <> ''
),
walk AS (
    SELECT *, filled_on + supply AS runs_out, 0::BIGINT AS gap FROM supplies WHERE step = 1
    UNION ALL
    SELECT s.*, greatest(s.filled_on, w.runs_out) + s.supply, greatest(s.filled_on - w.runs_out, 0)
    FROM walk w
    JOIN supplies s ON s.recipient_id = w.recipient_id AND s.drug_class = w.drug_class AND s.step = w.step + 1
)
SELECT
    recipient_id, drug_class, count(*) AS fills, min(service_from_dt) AS first_day,
    max(runs_out) - min(filled_on) AS span_days, sum(supply)::BIGINT AS covered_days,
    max(gap)::INT AS longest_gap, covered_days / span_days AS coverage
FROM walk
GROUP BY recipient_id, drug_class
