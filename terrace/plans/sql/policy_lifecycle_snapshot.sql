-- uses: _claims_silver
SELECT p.policy_no, p.pol_issue_date, p.pol_eff_date, c.first_claim_date, c.last_claim_date, p.pol_expiry_date, coalesce(c.n, 0) AS claim_count, CAST(datediff('day', p.pol_eff_date, c.first_claim_date) AS INTEGER) AS days_to_first_claim FROM silver_policies p LEFT JOIN (SELECT policy_no, min(claim_date) AS first_claim_date, max(claim_date) AS last_claim_date, count(*) AS n FROM silver_claims GROUP BY policy_no) c ON p.policy_no = c.policy_no
