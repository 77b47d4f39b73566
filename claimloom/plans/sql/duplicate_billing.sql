-- uses: live_claims, live_procedure
SELECT
    recipient_id, provider_id, service_from_dt, proc_cd,
    count(DISTINCT dcn) AS documents, count(*) AS claims, first_dcn,
    coalesce(sum(adjusted_price_amt), 0)::DECIMAL(23, 2) AS cost,
    coalesce(sum(adjusted_price_amt) FILTER (dcn <> first_dcn), 0)::DECIMAL(23, 2) AS repeat_cost
FROM (
    SELECT *, min(dcn) OVER (PARTITION BY recipient_id, provider_id, service_from_dt, proc_cd) AS first_dcn
    FROM live_claims JOIN (SELECT DISTINCT pk, proc_cd FROM live_procedure WHERE proc_cd <> '') USING (pk)
    WHERE provider_id <> '' AND service_from_dt IS NOT NULL
)
GROUP BY ALL
HAVING documents > 1
