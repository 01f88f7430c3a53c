-- uses: _retail_silver, _retail_gold
SELECT day_name, hour_of_day, CAST(grouping(day_name) * 2 + grouping(hour_of_day) AS INTEGER) AS grouping_level,
       sum(net_amount_inr) AS total_net_amount_inr
FROM sales GROUP BY CUBE (day_name, hour_of_day)
