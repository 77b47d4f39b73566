-- uses: live_claims, live_revenue_codes
SELECT
    pk,
    provider_id,
    count(*) FILTER (revenue_cd <> '0001') AS service_lines,
    coalesce(sum(revenue_total_charge_amt) FILTER (revenue_cd = '0001'), 0)::DECIMAL(23, 2) AS stated_total,
    coalesce(sum(revenue_total_charge_amt) FILTER (revenue_cd <> '0001'), 0)::DECIMAL(23, 2) AS line_total,
    (stated_total - line_total)::DECIMAL(23, 2) AS difference
FROM live_revenue_codes JOIN live_claims USING (pk)
GROUP BY pk, provider_id
HAVING bool_or(revenue_cd = '0001') AND difference <> 0
