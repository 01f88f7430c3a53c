-- uses: _retail_silver, _retail_gold
SELECT *, CAST(year(transaction_date) AS INTEGER) AS txn_year, CAST(month(transaction_date) AS INTEGER) AS txn_month FROM fact_order_items
