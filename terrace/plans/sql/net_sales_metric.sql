-- uses: _retail_silver, _retail_gold
SELECT region, channel, sum(net_amount_inr) AS net_sales FROM sales GROUP BY region, channel
