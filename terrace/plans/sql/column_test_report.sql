-- uses: _claims_silver
SELECT 'not_null' AS test_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS n_failing, count(*) FILTER (WHERE customer_id IS NULL) = 0 AS passed FROM retail_customers UNION ALL SELECT 'unique', 'customer_id', coalesce(sum(k), 0), coalesce(sum(k), 0) = 0 FROM (SELECT count(*) AS k FROM retail_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) UNION ALL SELECT 'accepted_values', 'country_code', count(*) FILTER (WHERE country_code IS NOT NULL AND country_code NOT IN ('IN', 'US', 'GB', 'AE', 'CA', 'AU', 'SG')), count(*) FILTER (WHERE country_code IS NOT NULL AND country_code NOT IN ('IN', 'US', 'GB', 'AE', 'CA', 'AU', 'SG')) = 0 FROM retail_customers
