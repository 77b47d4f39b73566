-- uses: live_diagnosis
WITH codes AS (SELECT DISTINCT pk, diag_cd FROM live_diagnosis WHERE diag_cd <> '')
SELECT * FROM (
    SELECT a.diag_cd AS code_a, b.diag_cd AS code_b, count(*) AS claims_estimate,
        (SELECT count(DISTINCT pk) FROM codes) AS coded_claims
    FROM codes a JOIN codes b ON a.pk = b.pk AND a.diag_cd < b.diag_cd
    GROUP BY code_a, code_b
)
WHERE claims_estimate * 5000 >= coded_claims
