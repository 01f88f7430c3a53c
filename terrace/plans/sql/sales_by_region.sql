-- uses: _retail_silver, _retail_gold
SELECT region, sum(net_amount_inr) AS total_net_amount_inr FROM sales GROUP BY region
