-- uses: _retail_silver, _retail_gold
SELECT * FROM sales WHERE transaction_date BETWEEN DATE '2024-11-01' AND DATE '2025-01-31' AND category_name IN ('Electronics', 'Books', 'Not Available')
