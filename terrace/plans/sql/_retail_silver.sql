silver_brands AS (
    SELECT upper(regexp_replace(brand_code, '[^A-Za-z0-9]', '', 'g')) AS brand_code,
           trim(brand_name) AS brand_name,
           CASE upper(trim(category_code)) WHEN 'GROCERY' THEN 'GRCY' WHEN 'BOOKS' THEN 'BKS' WHEN 'TOYS' THEN 'TOY'
                ELSE upper(trim(category_code)) END AS category_code
    FROM retail_brands
),
silver_categories AS (
    SELECT upper(trim(category_code)) AS category_code, min(category_name) AS category_name
    FROM retail_categories WHERE category_code IS NOT NULL GROUP BY 1
),
silver_products AS (
    SELECT product_id, sku, upper(trim(category_code)) AS category_code,
           upper(regexp_replace(brand_code, '[^A-Za-z0-9]', '', 'g')) AS brand_code, color, size,
           CASE material WHEN 'Coton' THEN 'Cotton' WHEN 'Alumium' THEN 'Aluminum' WHEN 'Ruber' THEN 'Rubber' ELSE material END AS material,
           TRY_CAST(replace(weight_grams, 'g', '') AS INTEGER) AS weight_grams,
           TRY_CAST(replace(length_cm, ',', '.') AS FLOAT) AS length_cm, width_cm, height_cm,
           coalesce(abs(rating_count), 0) AS rating_count, file_name, ingest_timestamp
    FROM retail_products
),
silver_customers AS (
    SELECT customer_id, coalesce(phone, 'Not Available') AS phone, country_code, country, state, file_name, ingest_timestamp
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingest_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
                 phone DESC NULLS LAST, country_code DESC NULLS LAST, country DESC NULLS LAST, state DESC NULLS LAST) AS rn
          FROM retail_customers WHERE customer_id IS NOT NULL)
    WHERE rn = 1
),
silver_calendar AS (
    SELECT date, year, day_name, quarter, week FROM (
        SELECT *, row_number() OVER (PARTITION BY date ORDER BY year DESC NULLS LAST, day_name DESC NULLS LAST,
                                     quarter DESC NULLS LAST, week DESC NULLS LAST) AS rn
        FROM (SELECT try_strptime(date, '%d-%m-%Y')::DATE AS date, year,
                     upper(left(trim(day_name), 1)) || lower(substr(trim(day_name), 2)) AS day_name,
                     coalesce('Q' || quarter || '-' || year, '') AS quarter,
                     coalesce('Week' || abs(week_of_year) || '-' || year, '') AS week
              FROM retail_calendar)
        WHERE date IS NOT NULL)
    WHERE rn = 1
),
silver_order_items AS (
    SELECT try_strptime(dt, '%Y-%m-%d')::DATE AS dt,
           coalesce(try_strptime(order_ts, '%Y-%m-%d %H:%M:%S'), try_strptime(order_ts, '%d-%m-%Y %H:%M')) AS order_ts,
           customer_id, order_id, TRY_CAST(item_seq AS INTEGER) AS item_seq, product_id,
           CASE WHEN quantity = 'Two' THEN 2 ELSE TRY_CAST(quantity AS INTEGER) END AS quantity,
           unit_price_currency,
           TRY_CAST(replace(unit_price, '$', '') AS DOUBLE) AS unit_price,
           TRY_CAST(replace(discount_pct, '%', '') AS DOUBLE) AS discount_pct,
           TRY_CAST(regexp_replace(tax_amount, '[^0-9.\-]', '', 'g') AS DOUBLE) AS tax_amount,
           CASE channel WHEN 'web' THEN 'Website' WHEN 'app' THEN 'Mobile' ELSE channel END AS channel,
           lower(trim(coupon_code)) AS coupon_code, file_name, ingest_timestamp
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id, item_seq ORDER BY ingest_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
                 dt DESC NULLS LAST, order_ts DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 quantity DESC NULLS LAST, unit_price_currency DESC NULLS LAST, unit_price DESC NULLS LAST,
                 discount_pct DESC NULLS LAST, tax_amount DESC NULLS LAST, channel DESC NULLS LAST, coupon_code DESC NULLS LAST) AS rn
          FROM retail_order_items)
    WHERE rn = 1
)
