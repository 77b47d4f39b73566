-- Sets grow one group at a time, each carrying the patients who have it.
-- uses: stage_diagnoses
WITH RECURSIVE chronic AS (
    SELECT DISTINCT recipient_id, ccs_category
    FROM stage_diagnoses WHERE chronic_indicator = 1 AND ccs_category IS NOT NULL
),
population AS (SELECT count(DISTINCT recipient_id) AS n, greatest(5, n / 100) AS needed FROM chronic),
frequent AS (
    SELECT [ccs_category] AS items, list(recipient_id) AS members FROM chronic GROUP BY ccs_category
    UNION ALL
    SELECT list_append(items, ccs_category), list(recipient_id)
    FROM (SELECT items, unnest(members) AS recipient_id FROM frequent) JOIN chronic USING (recipient_id)
    WHERE ccs_category > items[-1]
    GROUP BY items, ccs_category
    HAVING count(*) >= (SELECT needed FROM population)
)
SELECT
    array_to_string(items, ',') AS group_set,
    len(items)::INT AS set_size,
    len(members) AS patients,
    len(members) / (SELECT n FROM population) AS support
FROM frequent
WHERE len(items) > 1
