-- uses: risk_history, current_release
SELECT
    release_num, from_tier, risk_tier AS to_tier, count(*) AS patients,
    count(*) / sum(count(*)) OVER (PARTITION BY release_num, from_tier) AS share
FROM (SELECT *, lag(risk_tier) OVER (PARTITION BY recipient_id ORDER BY release_num) AS from_tier FROM risk_history)
WHERE from_tier IS NOT NULL AND release_num <= (SELECT release_num FROM current_release)
GROUP BY release_num, from_tier, risk_tier
