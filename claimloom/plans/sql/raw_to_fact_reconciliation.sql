-- uses: first_headers, first_fills, live_claims, live_fills, fact_exclusions
SELECT
    claim_type,
    release_num,
    CASE
        WHEN is_first IS NULL THEN 'resent'
        WHEN rejection_status_cd <> 'N' THEN 'rejected'
        WHEN claim_type = 'medical' AND adjudicated_dt IS NULL THEN 'undated'
        WHEN is_live IS NULL THEN 'voided'
        ELSE coalesce(reason, 'fact')
    END AS disposition,
    count(*) AS row_count,
    coalesce(sum(net_liability_amt), 0)::DECIMAL(23, 2) AS net_amt,
    coalesce(sum(price), 0)::DECIMAL(23, 2) AS cost
FROM (
    SELECT 'medical' AS claim_type, pk, release_num, rejection_status_cd, adjudicated_dt, net_liability_amt
    FROM raw_main_claims
    UNION ALL SELECT 'pharmacy', -id, release_num, 'N', adjudicated_dt, net_liability_amt FROM raw_pharmacy
)
LEFT JOIN (SELECT pk, true AS is_first FROM first_headers UNION ALL SELECT -id, true FROM first_fills) USING (pk)
LEFT JOIN (
    SELECT pk, true AS is_live, adjusted_price_amt AS price FROM live_claims
    UNION ALL SELECT -id, true, adjusted_price_amt FROM live_fills
) USING (pk)
LEFT JOIN fact_exclusions USING (pk)
GROUP BY ALL
