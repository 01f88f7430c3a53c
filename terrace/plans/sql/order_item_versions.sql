SELECT *, CAST(row_number() OVER w AS INTEGER) AS version,
       row_number() OVER w = count(*) OVER (PARTITION BY order_id, item_seq) AS is_latest
FROM (SELECT DISTINCT * FROM retail_order_items)
WINDOW w AS (PARTITION BY order_id, item_seq ORDER BY ingest_timestamp NULLS FIRST, file_name NULLS FIRST, dt NULLS FIRST, order_ts NULLS FIRST,
    customer_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, unit_price_currency NULLS FIRST, unit_price NULLS FIRST,
    discount_pct NULLS FIRST, tax_amount NULLS FIRST, channel NULLS FIRST, coupon_code NULLS FIRST)
