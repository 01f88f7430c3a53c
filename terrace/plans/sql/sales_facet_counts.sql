-- uses: _retail_silver, _retail_gold
SELECT 'category_name' AS facet, category_name AS value,
       count(*) FILTER (WHERE transaction_date BETWEEN DATE '2024-11-01' AND DATE '2025-01-31') AS n_rows
FROM sales GROUP BY category_name
UNION ALL
SELECT 'transaction_date' AS facet, CAST(transaction_date AS VARCHAR) AS value,
       count(*) FILTER (WHERE category_name IN ('Electronics', 'Books', 'Not Available')) AS n_rows
FROM sales GROUP BY transaction_date
