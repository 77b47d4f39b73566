-- The highest release with claim headers, and its date.
SELECT release_num, release_date AS as_of
FROM (SELECT max(release_num) AS release_num FROM raw_main_claims)
LEFT JOIN release_calendar USING (release_num)
