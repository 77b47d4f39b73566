-- uses: rule_matches, live_claims
WITH evidence AS (
    SELECT DISTINCT
        recipient_id, group_name, service_from_dt,
        count(*) FILTER (incl_excl = 'I') OVER so_far AS inclusions,
        count(*) FILTER (incl_excl = 'E') OVER so_far AS exclusions
    FROM rule_matches JOIN live_claims USING (pk, recipient_id)
    WHERE map_name = 'rules_primary' AND service_from_dt IS NOT NULL
    WINDOW so_far AS (PARTITION BY recipient_id, group_name ORDER BY service_from_dt)
),
days AS (
    SELECT
        *,
        inclusions > 0 AND if(group_name = 'SCD', inclusions >= 3 * exclusions, exclusions = 0) AS qualifies,
        lag(qualifies) OVER (PARTITION BY recipient_id, group_name ORDER BY service_from_dt)
            AND NOT qualifies AS is_exit
    FROM evidence
)
SELECT
    recipient_id,
    group_name,
    min(service_from_dt) FILTER (qualifies) AS entry_date,
    count(*) FILTER (is_exit)::INT AS exits,
    max(service_from_dt) FILTER (is_exit) AS last_exit_date,
    arg_max(qualifies, service_from_dt) AS is_member
FROM days
GROUP BY ALL
HAVING bool_or(qualifies)
