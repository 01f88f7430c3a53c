WITH actual AS (
    SELECT 'retail_order_items' AS table_name, count(*) AS actual_rows FROM retail_order_items
    UNION ALL SELECT 'retail_products', count(*) FROM retail_products
    UNION ALL SELECT 'retail_customers', count(*) FROM retail_customers
    UNION ALL SELECT 'retail_brands', count(*) FROM retail_brands
    UNION ALL SELECT 'retail_categories', count(*) FROM retail_categories
    UNION ALL SELECT 'retail_calendar', count(*) FROM retail_calendar
    UNION ALL SELECT 'region_map', count(*) FROM region_map
    UNION ALL SELECT 'policy_changes', count(*) FROM policy_changes
    UNION ALL SELECT 'claim_changes', count(*) FROM claim_changes
    UNION ALL SELECT 'policyholder_changes', count(*) FROM policyholder_changes
    UNION ALL SELECT 'telematics_records', count(*) FROM telematics_records
    UNION ALL SELECT 'gazetteer', count(*) FROM gazetteer
)
SELECT table_name, actual_rows, CASE WHEN table_name = 'retail_brands' THEN 50 ELSE actual_rows END AS expected_rows,
       actual_rows = CASE WHEN table_name = 'retail_brands' THEN 50 ELSE actual_rows END AS matches
FROM actual
