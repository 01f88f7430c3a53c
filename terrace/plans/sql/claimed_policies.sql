-- uses: _claims_silver
SELECT * FROM silver_policies p WHERE EXISTS (SELECT 1 FROM silver_claims c WHERE c.policy_no = p.policy_no)
