-- uses: live_claims, stage_diagnoses
WITH principal AS (
    SELECT pk, coalesce(ccs_category, 'UNMAPPED') AS diagnosis_group, chronic_indicator FROM stage_diagnoses
    QUALIFY row_number() OVER (PARTITION BY pk ORDER BY primary_diag_ind = 'Y' DESC, diag_cd, icd_version) = 1
)
SELECT
    coalesce(diagnosis_group, 'NONE') AS ccs_category,
    count(*) AS claims,
    count(DISTINCT recipient_id) AS patients,
    coalesce(sum(adjusted_price_amt), 0)::DECIMAL(23, 2) AS cost,
    coalesce(sum(adjusted_price_amt) FILTER (chronic_indicator = 1), 0)::DECIMAL(23, 2) AS chronic_cost
FROM live_claims LEFT JOIN principal USING (pk)
GROUP BY ALL
