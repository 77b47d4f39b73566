-- Each visit counts the patient's other visits of the year that were with the same provider.
-- uses: live_claims, categorize_professional
WITH visit_days AS (
    SELECT DISTINCT recipient_id, year(service_from_dt)::INT AS service_year, provider_id, service_from_dt
    FROM live_claims JOIN categorize_professional USING (pk)
    WHERE category2 = 'OUTPATIENT_VISIT' AND provider_id <> '' AND service_from_dt IS NOT NULL
)
SELECT
    recipient_id,
    service_year,
    count(*) AS visits,
    count(DISTINCT provider_id) AS providers,
    first(provider_id ORDER BY alike DESC, provider_id) AS usual_provider_id,
    (max(alike) + 1) / count(*) AS usual_share,
    sum(alike) / (count(*) * (count(*) - 1)) AS continuity
FROM (SELECT *, count(*) OVER (PARTITION BY recipient_id, service_year, provider_id) - 1 AS alike FROM visit_days)
GROUP BY recipient_id, service_year
HAVING count(*) >= 3
