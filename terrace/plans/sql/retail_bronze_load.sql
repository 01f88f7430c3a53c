SELECT 'retail_brands' AS table_name, count(*) AS row_count FROM retail_brands
UNION ALL SELECT 'retail_categories', count(*) FROM retail_categories
UNION ALL SELECT 'retail_products', count(*) FROM retail_products
UNION ALL SELECT 'retail_customers', count(*) FROM retail_customers
UNION ALL SELECT 'retail_calendar', count(*) FROM retail_calendar
UNION ALL SELECT 'retail_order_items', count(*) FROM retail_order_items
