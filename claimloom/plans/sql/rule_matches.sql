-- Each live diagnosis paired with every rule entry that includes or excludes its code.
-- uses: live_diagnosis
SELECT pk, recipient_id, map_name, group_name, incl_excl
FROM live_diagnosis JOIN code_maps ON code = diag_cd
WHERE map_name IN ('rules_primary', 'rules_pregnancy', 'rules_mental_health')
    AND group_name IS NOT NULL AND incl_excl IN ('I', 'E')
