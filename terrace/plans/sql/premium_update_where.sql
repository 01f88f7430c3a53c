-- uses: _claims_silver
SELECT * REPLACE (CASE WHEN product = 'Motor Elite' AND policytype = 'Comprehensive' THEN round(premium * 1.1, 2) ELSE premium END AS premium) FROM silver_policies
