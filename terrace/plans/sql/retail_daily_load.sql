-- uses: _retail_silver, _retail_gold
SELECT transaction_date, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers, sum(net_amount_inr)::BIGINT AS net_sales_inr
FROM fact_order_items GROUP BY transaction_date
