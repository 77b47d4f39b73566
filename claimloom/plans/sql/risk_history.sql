-- uses: acute_events
SELECT
    a.*,
    count(*) FILTER (event_type = 'ED')::INT AS ed_days,
    count(*) FILTER (event_type = 'IP')::INT AS ip_days,
    CASE
        WHEN ed_days + ip_days = 0 THEN 'Low'
        WHEN ed_days BETWEEN 1 AND 3 OR ip_days = 1 THEN 'Medium'
        ELSE 'High'
    END AS risk_tier
FROM (SELECT recipient_id, unnest((SELECT list(c) FROM release_calendar c), recursive := true) FROM patient_roster) a
LEFT JOIN acute_events e
    ON e.recipient_id = a.recipient_id AND service_from_dt BETWEEN release_date - INTERVAL 12 MONTH AND release_date
GROUP BY a.recipient_id, release_num, release_date
