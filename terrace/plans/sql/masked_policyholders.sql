-- uses: _claims_silver
SELECT customer_id, sha256(name) AS name_hash, CAST(year(date_of_birth) AS INTEGER) AS birth_year, CASE WHEN zip_code IS NOT NULL THEN substr(zip_code, 1, 2) || '***' END AS zip_prefix, borough FROM silver_policyholders
