-- uses: _retail_silver
SELECT * FROM silver_customers
