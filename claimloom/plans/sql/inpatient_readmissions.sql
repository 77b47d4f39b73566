-- Lists every covered day; the days of one stay then have the same distance from their rank.
-- uses: live_claims
WITH inpatient AS (SELECT * FROM live_claims WHERE record_id_cd = 'I' AND service_from_dt IS NOT NULL),
covered AS (
    SELECT DISTINCT
        recipient_id,
        unnest(generate_series(service_from_dt, greatest(service_from_dt, service_thru_dt), INTERVAL 1 DAY))::DATE
            AS covered_day
    FROM inpatient
),
stays AS (
    SELECT recipient_id, min(covered_day) AS admit_date, max(covered_day) AS discharge_date
    FROM (
        SELECT *, covered_day - (row_number() OVER (PARTITION BY recipient_id ORDER BY covered_day))::INT AS stay
        FROM covered
    )
    GROUP BY recipient_id, stay
)
SELECT
    recipient_id, admit_date, discharge_date, count(*) AS claims,
    coalesce(sum(adjusted_price_amt), 0)::DECIMAL(23, 2) AS cost,
    (lead(admit_date) OVER (PARTITION BY recipient_id ORDER BY admit_date) - discharge_date)::INT AS days_to_next,
    coalesce(days_to_next <= 30, false) AS readmitted
FROM stays JOIN inpatient USING (recipient_id)
WHERE service_from_dt BETWEEN admit_date AND discharge_date
GROUP BY recipient_id, admit_date, discharge_date
