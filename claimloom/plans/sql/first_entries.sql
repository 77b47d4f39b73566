-- The entry that counts for each key of the procedure, revenue and grouper maps.
SELECT * FROM code_maps
WHERE map_name IN ('procedure', 'revenue', 'grouper')
QUALIFY entry_id = min(entry_id) OVER (PARTITION BY map_name, code, if(map_name = 'grouper', icd_version, ''))
