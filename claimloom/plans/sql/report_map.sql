-- The report category and visit of each category triple.
SELECT category1, category2, category3, report_category, visit FROM code_maps
WHERE map_name = 'report'
QUALIFY entry_id = min(entry_id) OVER (PARTITION BY category1, category2, category3)
