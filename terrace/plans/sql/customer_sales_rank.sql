-- uses: _retail_silver, _retail_gold
SELECT customer_id, total_net_inr, CAST(rank() OVER (ORDER BY total_net_inr DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM (SELECT customer_id, sum(net_amount_inr) AS total_net_inr FROM sales GROUP BY customer_id)
