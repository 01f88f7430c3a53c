-- uses: _claims_silver
SELECT * FROM silver_policies WHERE sum_insured < 50000
