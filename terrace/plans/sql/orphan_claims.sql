-- uses: _claims_silver
SELECT claim_no, policy_no, claim_date, total FROM silver_claims c WHERE policy_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_policies p WHERE p.policy_no = c.policy_no)
