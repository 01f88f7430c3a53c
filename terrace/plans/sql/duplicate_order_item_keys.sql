SELECT order_id, item_seq, count(*) AS n_rows FROM retail_order_items GROUP BY order_id, item_seq HAVING count(*) > 1
