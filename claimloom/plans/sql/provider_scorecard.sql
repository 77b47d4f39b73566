-- uses: first_headers, voids, live_claims
SELECT
    h.provider_id,
    count(*) AS submitted,
    count(*) FILTER (h.rejection_status_cd <> 'N') AS rejected,
    count(void_release) FILTER (h.rejection_status_cd = 'N') AS voided,
    count(c.pk) AS live_claims,
    count(*) FILTER (price_rule = 'correction') AS corrected,
    count(DISTINCT c.recipient_id) AS patients,
    coalesce(sum(adjusted_price_amt), 0)::DECIMAL(23, 2) AS cost,
    median(c.adjudicated_dt - c.service_thru_dt)::DOUBLE AS median_lag_days
FROM first_headers h
LEFT JOIN voids USING (dcn, service_line_nbr, recipient_id, adjudicated_dt)
LEFT JOIN live_claims c ON c.pk = h.pk
GROUP BY ALL
