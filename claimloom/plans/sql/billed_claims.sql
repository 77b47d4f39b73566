-- The accepted, dated claims with their price before any correction.
-- uses: first_headers
SELECT
    *,
    encounter_price_amt IN (9999.99, 99999.99) AND catg_of_service_cd IN ('30', '030') AS is_placeholder,
    CASE
        WHEN is_placeholder THEN 0
        WHEN net_liability_amt + encounter_price_amt IS NOT NULL THEN greatest(net_liability_amt, encounter_price_amt)
    END AS billed_price
FROM first_headers
WHERE rejection_status_cd = 'N' AND adjudicated_dt IS NOT NULL
