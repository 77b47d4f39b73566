-- Works out each claim's state in its own release and in every later one that adjusts it.
-- uses: billed_claims, first_adjustments
WITH adjusted AS (
    SELECT pk, c.release_num AS claim_release, a.release_num, void_ind, corrected_net_liability_amt AS amount
    FROM billed_claims c JOIN first_adjustments a USING (dcn, service_line_nbr, recipient_id, adjudicated_dt)
),
moments AS (
    SELECT pk, release_num AS moment FROM billed_claims
    UNION SELECT pk, release_num FROM adjusted WHERE release_num > claim_release
),
states AS (
    SELECT
        m.pk,
        moment,
        count(*) FILTER (void_ind = 'Y') = 0 AS is_live,
        if(
            count(*) FILTER (void_ind = '') > 0,
            first(amount ORDER BY a.release_num DESC, amount DESC NULLS LAST) FILTER (void_ind = ''),
            billed_price
        ) AS price
    FROM moments m
    JOIN billed_claims USING (pk)
    LEFT JOIN adjusted a ON a.pk = m.pk AND a.release_num <= moment
    GROUP BY m.pk, moment, billed_price
),
changes AS (
    SELECT * FROM states
    WINDOW claim AS (PARTITION BY pk ORDER BY moment)
    QUALIFY lag(is_live) OVER claim IS DISTINCT FROM is_live OR lag(price) OVER claim IS DISTINCT FROM price
)
SELECT
    pk, moment AS from_release, lead(moment) OVER claim AS to_release, price AS adjusted_price_amt,
    CASE lead(is_live) OVER claim WHEN true THEN 'repriced' WHEN false THEN 'voided' END AS end_reason
FROM changes
WINDOW claim AS (PARTITION BY pk ORDER BY moment)
QUALIFY is_live
