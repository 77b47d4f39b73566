-- uses: acute_events, categorize_claims
SELECT
    e.recipient_id, e.service_from_dt, event_type, end_date, v.pk AS visit_pk, v.service_from_dt AS visit_date,
    (visit_date - end_date)::INT AS days_to_visit, coalesce(days_to_visit <= 30, false) AS within_30_days
FROM (SELECT *, greatest(service_from_dt, service_thru_dt) AS end_date FROM acute_events) e
ASOF LEFT JOIN (
    SELECT recipient_id, service_from_dt, min(pk) AS pk FROM categorize_claims
    WHERE category1 = 'NIPS' AND category2 = 'OUTPATIENT_VISIT' AND service_from_dt IS NOT NULL
    GROUP BY ALL
) v ON e.recipient_id = v.recipient_id AND e.end_date < v.service_from_dt
