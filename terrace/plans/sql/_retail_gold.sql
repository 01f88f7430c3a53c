dim_products AS (
    SELECT p.product_id, p.sku, p.category_code, coalesce(b.category_name, 'Not Available') AS category_name, p.brand_code,
           coalesce(b.brand_name, 'Not Available') AS brand_name, p.color, p.size, p.material, p.weight_grams, p.length_cm,
           p.width_cm, p.height_cm, p.rating_count, p.file_name, p.ingest_timestamp
    FROM silver_products p
    LEFT JOIN (SELECT b.brand_code, b.brand_name, c.category_name FROM silver_brands b JOIN silver_categories c USING (category_code)) b
      ON p.brand_code = b.brand_code
),
dim_customers AS (
    SELECT c.customer_id, c.phone, c.country_code, c.country, c.state, coalesce(r.region, 'Other') AS region
    FROM silver_customers c
    LEFT JOIN (SELECT DISTINCT country, state, region FROM region_map) r ON c.country = r.country AND c.state = r.state
),
dim_date AS (
    SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_id, date, year, strftime(date, '%B') AS month_name, day_name,
           CASE WHEN day_name IN ('Saturday', 'Sunday') THEN 1 ELSE 0 END AS is_weekend, quarter, week
    FROM silver_calendar
),
fact_order_items AS (
    SELECT CAST(strftime(dt, '%Y%m%d') AS INTEGER) AS date_id, dt AS transaction_date, order_ts AS transaction_ts,
           order_id AS transaction_id, customer_id, item_seq AS seq_no, product_id, channel, coupon_code,
           CASE WHEN coupon_code IS NOT NULL THEN 1 ELSE 0 END AS coupon_flag, unit_price_currency, quantity, unit_price,
           gross_amount, discount_pct AS discount_percent, CAST(discount_amount AS BIGINT) AS discount_amount, tax_amount,
           net_amount, CAST(ceil(net_amount * rate) AS BIGINT) AS net_amount_inr
    FROM (SELECT *, gross_amount - discount_amount + tax_amount AS net_amount FROM (
          SELECT *, ceil(gross_amount * (discount_pct / 100.0)) AS discount_amount FROM (
          SELECT *, CAST(quantity AS DOUBLE) * unit_price AS gross_amount,
                 CASE upper(trim(unit_price_currency)) WHEN 'INR' THEN 1.00::DOUBLE WHEN 'AED' THEN 24.18::DOUBLE
                      WHEN 'AUD' THEN 57.55::DOUBLE WHEN 'CAD' THEN 62.93::DOUBLE WHEN 'GBP' THEN 117.98::DOUBLE
                      WHEN 'SGD' THEN 68.18::DOUBLE WHEN 'USD' THEN 88.29::DOUBLE END AS rate
          FROM silver_order_items)))
),
sales AS (
    SELECT f.*, d.year, d.month_name, d.day_name, d.is_weekend, d.quarter, d.week,
           p.sku, p.category_code, p.category_name, p.brand_code, p.brand_name, p.color, p.size, p.rating_count,
           c.country, c.state, c.region, hour(f.transaction_ts) AS hour_of_day
    FROM fact_order_items f
    JOIN dim_date d ON f.date_id = d.date_id
    JOIN dim_products p ON f.product_id = p.product_id
    JOIN dim_customers c ON f.customer_id = c.customer_id
)
