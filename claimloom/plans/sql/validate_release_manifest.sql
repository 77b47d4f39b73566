SELECT
    release_num,
    release_date,
    len(list_intersect(feeds, expected))::INT AS feeds_present,
    coalesce(array_to_string([feed FOR feed IN expected IF NOT list_contains(feeds, feed)], ','), '') AS missing_feeds,
    coalesce(array_to_string([feed FOR feed IN feeds IF NOT list_contains(expected, feed)], ','), '')
        AS unexpected_feeds,
    line_count,
    CASE WHEN feeds_present = 13 THEN 'complete' WHEN feeds_present >= 11 THEN 'usable' ELSE 'incomplete' END AS status
FROM (
    SELECT release_num, list(DISTINCT feed ORDER BY feed) AS feeds, count(*) AS line_count, [
        'adjustments', 'compound_drugs', 'diagnosis', 'immunization', 'institutional', 'lead_tests', 'main_claims',
        'nips', 'pharmacy', 'procedure', 'recipient_flags', 'revenue_codes', 'vaccine_registry'
    ] AS expected
    FROM feed_lines
    GROUP BY release_num
)
LEFT JOIN release_calendar USING (release_num)
