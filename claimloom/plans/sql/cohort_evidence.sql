-- uses: rule_matches
SELECT
    *,
    inclusions / (inclusions + exclusions) AS ratio,
    inclusions > 0 AND if(group_name = 'SCD', inclusions >= 3 * exclusions, exclusions = 0) AS is_member
FROM (
    SELECT
        recipient_id, map_name, group_name,
        count(*) FILTER (incl_excl = 'I') AS inclusions, count(*) FILTER (incl_excl = 'E') AS exclusions
    FROM rule_matches
    GROUP BY ALL
)
