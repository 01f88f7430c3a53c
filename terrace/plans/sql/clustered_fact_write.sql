-- uses: _retail_silver, _retail_gold
SELECT * FROM fact_order_items
