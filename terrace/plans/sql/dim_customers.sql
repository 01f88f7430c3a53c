-- uses: _retail_silver, _retail_gold
SELECT * FROM dim_customers
