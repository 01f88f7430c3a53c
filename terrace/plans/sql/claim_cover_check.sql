-- uses: _claims_silver
, terms AS (
    SELECT policy_no, pol_issue_date, pol_eff_date, pol_expiry_date, sum_insured, deductable FROM policy_log
    WHERE policy_no IS NOT NULL AND pol_issue_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY policy_no, pol_issue_date ORDER BY change_seq DESC) = 1
)
SELECT c.claim_no, c.policy_no, c.incident_date,
       CASE WHEN t.policy_no IS NOT NULL THEN 'covered' WHEN c.policy_no IS NULL OR c.policy_no NOT IN (SELECT policy_no FROM terms) THEN 'unknown policy'
            WHEN c.incident_date IS NULL THEN 'no date' ELSE 'not covered' END AS cover,
       t.pol_eff_date AS term_start, t.pol_expiry_date AS term_end, t.sum_insured, t.deductable
FROM silver_claims c LEFT JOIN terms t ON t.policy_no = c.policy_no AND c.incident_date BETWEEN t.pol_eff_date AND t.pol_expiry_date
QUALIFY row_number() OVER (PARTITION BY c.claim_no, c.policy_no ORDER BY t.pol_eff_date DESC NULLS LAST, t.pol_issue_date DESC NULLS LAST) = 1
