-- uses: linked_rows
SELECT * EXCLUDE (release_num), count(*) AS row_count, count(*) FILTER (release_num > header_release) AS late_rows
FROM linked_rows
GROUP BY ALL
