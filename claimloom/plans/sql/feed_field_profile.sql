-- uses: field_texts
SELECT
    release_num, feed, field_name, count(*) AS line_count,
    count(*) FILTER (field_text = '') AS blank_count,
    count(*) FILTER (is_malformed) AS invalid_count,
    count(DISTINCT nullif(field_text, '')) AS distinct_count,
    min(nullif(field_text, '')) AS min_text,
    max(nullif(field_text, '')) AS max_text
FROM field_texts
GROUP BY ALL
