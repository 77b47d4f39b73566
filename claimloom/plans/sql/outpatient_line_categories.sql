-- uses: live_claims, live_institutional, live_revenue_codes, first_entries
WITH code_sets AS (
    SELECT code, category3, level2, set_rank
    FROM code_maps
    JOIN (VALUES
        ('OUTPATIENT_OP', 'OUTPATIENT', 3),
        ('AMBULANCE_OP', 'ANCILLARY', 8),
        ('DME_OP', 'ANCILLARY', 9),
        ('HOME_HEALTH_OP', 'ANCILLARY', 10)
    ) known (category3, level2, set_rank) USING (category3)
    WHERE map_name = 'hcpcs'
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY set_rank DESC) = 1
)
SELECT
    pk, seq_line_nbr, revenue_cd, revenue_hcpcs_cd, revenue_total_charge_amt,
    coalesce(level2, r.category2, 'UNCLASSIFIED') AS category2,
    coalesce(s.category3, r.category3, 'UNCLASSIFIED') AS category3,
    coalesce(set_rank, r.category2_rank, 15) AS category2_rank,
    coalesce(set_rank, r.category3_rank, 15) AS category3_rank,
    CASE WHEN s.code IS NOT NULL THEN 'hcpcs' WHEN r.code IS NOT NULL THEN 'revenue' ELSE 'default' END AS decided_by
FROM live_revenue_codes
LEFT JOIN code_sets s ON s.code = revenue_hcpcs_cd
LEFT JOIN first_entries r ON r.map_name = 'revenue' AND r.code = revenue_cd
WHERE pk IN (SELECT pk FROM live_claims WHERE record_id_cd = 'O') AND pk IN (SELECT pk FROM live_institutional)
