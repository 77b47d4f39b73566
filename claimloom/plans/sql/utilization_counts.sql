-- uses: patient_anchors, lookback_events
SELECT a.*, count(*) FILTER (event_type = 'ED')::INT AS ed_days, count(*) FILTER (event_type = 'IP')::INT AS ip_days
FROM patient_anchors a LEFT JOIN lookback_events USING (recipient_id, anchor)
GROUP BY ALL
