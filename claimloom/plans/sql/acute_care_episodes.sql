-- uses: acute_events, live_claims
WITH RECURSIVE episodes AS (
    SELECT recipient_id, 1 AS episode_no, min(service_from_dt) AS start_date FROM acute_events GROUP BY recipient_id
    UNION ALL
    SELECT recipient_id, episode_no + 1, min(service_from_dt)
    FROM episodes JOIN acute_events USING (recipient_id)
    WHERE service_from_dt > start_date + 29
    GROUP BY recipient_id, episode_no
)
SELECT
    p.*,
    max(event_type) FILTER (c.service_from_dt = start_date) AS opening_type,
    count(*) FILTER (event_type = 'ED')::INT AS ed_days,
    count(*) FILTER (event_type = 'IP')::INT AS ip_days,
    count(*) AS claims,
    coalesce(sum(adjusted_price_amt), 0)::DECIMAL(23, 2) AS cost
FROM episodes p
JOIN live_claims c ON c.recipient_id = p.recipient_id AND c.service_from_dt BETWEEN start_date AND start_date + 29
LEFT JOIN acute_events USING (pk)
GROUP BY p.recipient_id, episode_no, start_date
