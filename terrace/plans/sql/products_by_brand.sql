-- uses: _retail_silver
SELECT brand_code, list_sort(list(product_id)) AS product_ids, CAST(count(*) AS INTEGER) AS n_products
FROM silver_products WHERE brand_code IS NOT NULL GROUP BY brand_code
