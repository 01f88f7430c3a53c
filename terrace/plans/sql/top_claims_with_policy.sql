-- uses: _claims_silver
SELECT c.claim_no, c.policy_no, c.claim_date, c.total, c.incident_severity, p.policytype, p.make, p.model, p.premium FROM (SELECT * FROM silver_claims WHERE total IS NOT NULL ORDER BY total DESC, claim_no, policy_no LIMIT 20) c LEFT JOIN silver_policies p ON c.policy_no = p.policy_no
