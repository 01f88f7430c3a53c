-- uses: _retail_silver, _retail_gold
SELECT category_name, CAST(year(transaction_date) AS INTEGER) AS year,
       coalesce(sum(net_amount_inr) FILTER (WHERE month(transaction_date) = 1), 0) AS "1_month_sales",
       coalesce(sum(net_amount_inr) FILTER (WHERE month(transaction_date) = 2), 0) AS "2_month_sales",
       coalesce(sum(net_amount_inr) FILTER (WHERE month(transaction_date) = 3), 0) AS "3_month_sales",
       coalesce(sum(net_amount_inr) FILTER (WHERE month(transaction_date) = 4), 0) AS "4_month_sales",
       coalesce(sum(net_amount_inr) FILTER (WHERE month(transaction_date) = 5), 0) AS "5_month_sales",
       coalesce(sum(net_amount_inr) FILTER (WHERE month(transaction_date) = 6), 0) AS "6_month_sales",
       coalesce(sum(net_amount_inr) FILTER (WHERE month(transaction_date) = 7), 0) AS "7_month_sales",
       coalesce(sum(net_amount_inr) FILTER (WHERE month(transaction_date) = 8), 0) AS "8_month_sales",
       coalesce(sum(net_amount_inr) FILTER (WHERE month(transaction_date) = 9), 0) AS "9_month_sales",
       coalesce(sum(net_amount_inr) FILTER (WHERE month(transaction_date) = 10), 0) AS "10_month_sales",
       coalesce(sum(net_amount_inr) FILTER (WHERE month(transaction_date) = 11), 0) AS "11_month_sales",
       coalesce(sum(net_amount_inr) FILTER (WHERE month(transaction_date) = 12), 0) AS "12_month_sales"
FROM sales WHERE transaction_date IS NOT NULL GROUP BY 1, 2
