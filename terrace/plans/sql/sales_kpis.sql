-- uses: _retail_silver, _retail_gold
SELECT sum(net_amount_inr) AS total_net_amount_inr, count(*) AS line_count FROM sales
