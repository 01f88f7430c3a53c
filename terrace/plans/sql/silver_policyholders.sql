-- uses: _claims_silver
SELECT * FROM silver_policyholders
