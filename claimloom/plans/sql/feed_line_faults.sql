-- uses: field_texts
SELECT
    line_id, release_num, feed, length(line_text)::INT AS line_length,
    CASE
        WHEN trim(line_text, ' ') = '' THEN 'empty'
        WHEN length(line_text) < sum(width) THEN 'short'
        WHEN trim(substring(line_text, sum(width)::INT + 1), ' ') <> '' THEN 'long'
        ELSE 'ok'
    END AS shape,
    coalesce(string_agg(field_name, ',' ORDER BY start) FILTER (is_malformed), '') AS bad_fields
FROM field_texts
GROUP BY line_id, release_num, feed, line_text
HAVING shape <> 'ok' OR bad_fields <> ''
