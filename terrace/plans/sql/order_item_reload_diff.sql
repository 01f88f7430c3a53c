WITH ranked AS (
    SELECT *, contains(file_name, '/reload/') AS is_reload,
           row_number() OVER (PARTITION BY order_id, item_seq, contains(file_name, '/reload/')
               ORDER BY ingest_timestamp DESC NULLS LAST, file_name DESC NULLS LAST, dt DESC NULLS LAST, order_ts DESC NULLS LAST,
                        customer_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
                        unit_price_currency DESC NULLS LAST, unit_price DESC NULLS LAST, discount_pct DESC NULLS LAST,
                        tax_amount DESC NULLS LAST, channel DESC NULLS LAST, coupon_code DESC NULLS LAST) AS rn
    FROM retail_order_items
)
SELECT a.order_id, a.item_seq, b.quantity AS quantity_before, a.quantity AS quantity_after,
       b.unit_price AS unit_price_before, a.unit_price AS unit_price_after, b.file_name AS file_name_before,
       a.file_name AS file_name_after, b.ingest_timestamp AS ingest_timestamp_before, a.ingest_timestamp AS ingest_timestamp_after
FROM (SELECT * FROM ranked WHERE is_reload AND rn = 1) a
JOIN (SELECT * FROM ranked WHERE NOT is_reload AND rn = 1) b ON a.order_id = b.order_id AND a.item_seq = b.item_seq
