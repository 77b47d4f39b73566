-- uses: live_claims, live_institutional
WITH cases AS (
    SELECT
        pk, provider_id, drg_group_cd, soi_cd,
        service_thru_dt - service_from_dt + 1 AS days, adjusted_price_amt AS price
    FROM live_claims JOIN live_institutional USING (pk)
    WHERE record_id_cd = 'I' AND provider_id <> '' AND price IS NOT NULL AND days >= 1 AND drg_group_cd <> ''
),
compared AS (
    SELECT c.pk, c.provider_id, c.days, c.price, avg(p.days) AS peer_days, avg(p.price) AS peer_price
    FROM cases c
    LEFT JOIN cases p ON (p.drg_group_cd, p.soi_cd) = (c.drg_group_cd, c.soi_cd) AND p.provider_id <> c.provider_id
    GROUP BY ALL
)
SELECT
    provider_id, count(*) AS claims, count(peer_days) AS compared_claims,
    coalesce(sum(days) FILTER (peer_days IS NOT NULL), 0)::BIGINT AS observed_days,
    coalesce(sum(peer_days), 0) AS expected_days,
    if(expected_days > 0, observed_days / expected_days, NULL) AS days_ratio,
    coalesce(sum(price) FILTER (peer_days IS NOT NULL), 0) AS observed_cost,
    coalesce(sum(peer_price), 0) AS expected_cost,
    if(expected_cost > 0, observed_cost / expected_cost, NULL) AS cost_ratio
FROM compared
GROUP BY provider_id
