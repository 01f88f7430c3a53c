SELECT 'retail_order_items' AS table_name, 'dt' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "dt" IS NULL) AS n_nulls, count(*) FILTER (WHERE "dt" IS NULL) = 0 AS passes_not_null FROM retail_order_items
UNION ALL
SELECT 'retail_order_items' AS table_name, 'order_ts' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "order_ts" IS NULL) AS n_nulls, count(*) FILTER (WHERE "order_ts" IS NULL) = 0 AS passes_not_null FROM retail_order_items
UNION ALL
SELECT 'retail_order_items' AS table_name, 'customer_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "customer_id" IS NULL) AS n_nulls, count(*) FILTER (WHERE "customer_id" IS NULL) = 0 AS passes_not_null FROM retail_order_items
UNION ALL
SELECT 'retail_order_items' AS table_name, 'order_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "order_id" IS NULL) AS n_nulls, count(*) FILTER (WHERE "order_id" IS NULL) = 0 AS passes_not_null FROM retail_order_items
UNION ALL
SELECT 'retail_order_items' AS table_name, 'item_seq' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "item_seq" IS NULL) AS n_nulls, count(*) FILTER (WHERE "item_seq" IS NULL) = 0 AS passes_not_null FROM retail_order_items
UNION ALL
SELECT 'retail_order_items' AS table_name, 'product_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "product_id" IS NULL) AS n_nulls, count(*) FILTER (WHERE "product_id" IS NULL) = 0 AS passes_not_null FROM retail_order_items
UNION ALL
SELECT 'retail_order_items' AS table_name, 'quantity' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "quantity" IS NULL) AS n_nulls, count(*) FILTER (WHERE "quantity" IS NULL) = 0 AS passes_not_null FROM retail_order_items
UNION ALL
SELECT 'retail_order_items' AS table_name, 'unit_price_currency' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "unit_price_currency" IS NULL) AS n_nulls, count(*) FILTER (WHERE "unit_price_currency" IS NULL) = 0 AS passes_not_null FROM retail_order_items
UNION ALL
SELECT 'retail_order_items' AS table_name, 'unit_price' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "unit_price" IS NULL) AS n_nulls, count(*) FILTER (WHERE "unit_price" IS NULL) = 0 AS passes_not_null FROM retail_order_items
UNION ALL
SELECT 'retail_order_items' AS table_name, 'discount_pct' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "discount_pct" IS NULL) AS n_nulls, count(*) FILTER (WHERE "discount_pct" IS NULL) = 0 AS passes_not_null FROM retail_order_items
UNION ALL
SELECT 'retail_order_items' AS table_name, 'tax_amount' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "tax_amount" IS NULL) AS n_nulls, count(*) FILTER (WHERE "tax_amount" IS NULL) = 0 AS passes_not_null FROM retail_order_items
UNION ALL
SELECT 'retail_order_items' AS table_name, 'channel' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "channel" IS NULL) AS n_nulls, count(*) FILTER (WHERE "channel" IS NULL) = 0 AS passes_not_null FROM retail_order_items
UNION ALL
SELECT 'retail_order_items' AS table_name, 'coupon_code' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "coupon_code" IS NULL) AS n_nulls, count(*) FILTER (WHERE "coupon_code" IS NULL) = 0 AS passes_not_null FROM retail_order_items
UNION ALL
SELECT 'retail_order_items' AS table_name, 'file_name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "file_name" IS NULL) AS n_nulls, count(*) FILTER (WHERE "file_name" IS NULL) = 0 AS passes_not_null FROM retail_order_items
UNION ALL
SELECT 'retail_order_items' AS table_name, 'ingest_timestamp' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ingest_timestamp" IS NULL) AS n_nulls, count(*) FILTER (WHERE "ingest_timestamp" IS NULL) = 0 AS passes_not_null FROM retail_order_items
UNION ALL
SELECT 'policy_changes' AS table_name, 'POLICY_NO' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "POLICY_NO" IS NULL) AS n_nulls, count(*) FILTER (WHERE "POLICY_NO" IS NULL) = 0 AS passes_not_null FROM policy_changes
UNION ALL
SELECT 'policy_changes' AS table_name, 'CUST_ID' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "CUST_ID" IS NULL) AS n_nulls, count(*) FILTER (WHERE "CUST_ID" IS NULL) = 0 AS passes_not_null FROM policy_changes
UNION ALL
SELECT 'policy_changes' AS table_name, 'POLICYTYPE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "POLICYTYPE" IS NULL) AS n_nulls, count(*) FILTER (WHERE "POLICYTYPE" IS NULL) = 0 AS passes_not_null FROM policy_changes
UNION ALL
SELECT 'policy_changes' AS table_name, 'POL_ISSUE_DATE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "POL_ISSUE_DATE" IS NULL) AS n_nulls, count(*) FILTER (WHERE "POL_ISSUE_DATE" IS NULL) = 0 AS passes_not_null FROM policy_changes
UNION ALL
SELECT 'policy_changes' AS table_name, 'POL_EFF_DATE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "POL_EFF_DATE" IS NULL) AS n_nulls, count(*) FILTER (WHERE "POL_EFF_DATE" IS NULL) = 0 AS passes_not_null FROM policy_changes
UNION ALL
SELECT 'policy_changes' AS table_name, 'POL_EXPIRY_DATE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "POL_EXPIRY_DATE" IS NULL) AS n_nulls, count(*) FILTER (WHERE "POL_EXPIRY_DATE" IS NULL) = 0 AS passes_not_null FROM policy_changes
UNION ALL
SELECT 'policy_changes' AS table_name, 'MAKE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "MAKE" IS NULL) AS n_nulls, count(*) FILTER (WHERE "MAKE" IS NULL) = 0 AS passes_not_null FROM policy_changes
UNION ALL
SELECT 'policy_changes' AS table_name, 'MODEL' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "MODEL" IS NULL) AS n_nulls, count(*) FILTER (WHERE "MODEL" IS NULL) = 0 AS passes_not_null FROM policy_changes
UNION ALL
SELECT 'policy_changes' AS table_name, 'MODEL_YEAR' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "MODEL_YEAR" IS NULL) AS n_nulls, count(*) FILTER (WHERE "MODEL_YEAR" IS NULL) = 0 AS passes_not_null FROM policy_changes
UNION ALL
SELECT 'policy_changes' AS table_name, 'CHASSIS_NO' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "CHASSIS_NO" IS NULL) AS n_nulls, count(*) FILTER (WHERE "CHASSIS_NO" IS NULL) = 0 AS passes_not_null FROM policy_changes
UNION ALL
SELECT 'policy_changes' AS table_name, 'USE_OF_VEHICLE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "USE_OF_VEHICLE" IS NULL) AS n_nulls, count(*) FILTER (WHERE "USE_OF_VEHICLE" IS NULL) = 0 AS passes_not_null FROM policy_changes
UNION ALL
SELECT 'policy_changes' AS table_name, 'PRODUCT' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "PRODUCT" IS NULL) AS n_nulls, count(*) FILTER (WHERE "PRODUCT" IS NULL) = 0 AS passes_not_null FROM policy_changes
UNION ALL
SELECT 'policy_changes' AS table_name, 'SUM_INSURED' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "SUM_INSURED" IS NULL) AS n_nulls, count(*) FILTER (WHERE "SUM_INSURED" IS NULL) = 0 AS passes_not_null FROM policy_changes
UNION ALL
SELECT 'policy_changes' AS table_name, 'PREMIUM' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "PREMIUM" IS NULL) AS n_nulls, count(*) FILTER (WHERE "PREMIUM" IS NULL) = 0 AS passes_not_null FROM policy_changes
UNION ALL
SELECT 'policy_changes' AS table_name, 'DEDUCTABLE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "DEDUCTABLE" IS NULL) AS n_nulls, count(*) FILTER (WHERE "DEDUCTABLE" IS NULL) = 0 AS passes_not_null FROM policy_changes
UNION ALL
SELECT 'policy_changes' AS table_name, 'change_op' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "change_op" IS NULL) AS n_nulls, count(*) FILTER (WHERE "change_op" IS NULL) = 0 AS passes_not_null FROM policy_changes
UNION ALL
SELECT 'policy_changes' AS table_name, 'change_seq' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "change_seq" IS NULL) AS n_nulls, count(*) FILTER (WHERE "change_seq" IS NULL) = 0 AS passes_not_null FROM policy_changes
UNION ALL
SELECT 'policy_changes' AS table_name, 'ingested_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ingested_at" IS NULL) AS n_nulls, count(*) FILTER (WHERE "ingested_at" IS NULL) = 0 AS passes_not_null FROM policy_changes
UNION ALL
SELECT 'policy_changes' AS table_name, 'source_file' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "source_file" IS NULL) AS n_nulls, count(*) FILTER (WHERE "source_file" IS NULL) = 0 AS passes_not_null FROM policy_changes
