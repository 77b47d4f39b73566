-- Every adjustment once, in the release that first brought it.
SELECT * EXCLUDE (release_num), min(release_num) AS release_num FROM raw_adjustments GROUP BY ALL
