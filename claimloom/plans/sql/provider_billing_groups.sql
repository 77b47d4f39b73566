-- Lists every provider that each one can reach.
WITH RECURSIVE billed AS (
    SELECT provider_id, payee_id, provider_npi FROM raw_main_claims WHERE provider_id <> ''
    UNION ALL SELECT provider_id, payee_id, provider_npi FROM raw_pharmacy WHERE provider_id <> ''
),
identifiers AS (
    SELECT provider_id, 'payee ' || payee_id AS identifier FROM billed WHERE payee_id <> ''
    UNION SELECT provider_id, 'npi ' || provider_npi FROM billed WHERE provider_npi <> ''
),
links AS (
    SELECT a.provider_id AS reached, b.provider_id AS onward FROM identifiers a JOIN identifiers b USING (identifier)
),
reach AS (
    SELECT provider_id, provider_id AS reached FROM billed
    UNION SELECT provider_id, onward FROM reach JOIN links USING (reached)
)
SELECT provider_id, min(reached) AS group_id, count(*) AS group_size, sum(own_rows)::BIGINT AS group_rows
FROM reach JOIN (SELECT provider_id AS reached, count(*) AS own_rows FROM billed GROUP BY ALL) USING (reached)
GROUP BY ALL
