-- uses: _claims_silver
SELECT coalesce(p.policy_no, c.policy_no) AS policy_no, c.claim_no, p.premium, c.total, p.policy_no IS NOT NULL AS has_policy, c.claim_no IS NOT NULL AS has_claim FROM silver_policies p FULL OUTER JOIN silver_claims c ON p.policy_no = c.policy_no
