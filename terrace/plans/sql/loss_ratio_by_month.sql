-- uses: _claims_silver
, terms AS (
    SELECT product, abs(premium) AS premium, pol_eff_date AS a, pol_expiry_date AS b
    FROM (SELECT *, row_number() OVER (PARTITION BY policy_no, pol_issue_date ORDER BY change_seq DESC) AS rn FROM policy_log WHERE policy_no IS NOT NULL)
    WHERE rn = 1 AND premium IS NOT NULL AND pol_eff_date <= pol_expiry_date
),
days AS (SELECT product, premium / (b - a + 1) AS earned, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS day FROM terms),
parts AS (
    SELECT product, date_trunc('month', day)::DATE AS month, earned, 0 AS claimed FROM days
    UNION ALL
    SELECT p.product, date_trunc('month', c.incident_date)::DATE, 0, coalesce(c.total, 0)
    FROM silver_claims c JOIN silver_policies p ON c.policy_no = p.policy_no WHERE c.incident_date IS NOT NULL
)
SELECT product, month, sum(earned)::DOUBLE AS earned_premium, sum(claimed)::BIGINT AS claimed_amount,
       CASE WHEN sum(earned) <> 0 THEN sum(claimed) / sum(earned) END AS loss_ratio
FROM parts GROUP BY product, month
