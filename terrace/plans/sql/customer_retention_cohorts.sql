-- uses: _retail_silver, _retail_gold
, months AS (
    SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS m FROM fact_order_items
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
cohorts AS (SELECT customer_id, min(m) AS c FROM months GROUP BY 1),
cells AS (SELECT c, n, unnest(range(date_diff('month', c, (SELECT max(m) FROM months)) + 1)) AS k FROM (SELECT c, count(*) AS n FROM cohorts GROUP BY c)),
active AS (SELECT c, date_diff('month', c, m) AS k, count(*) AS n FROM months JOIN cohorts USING (customer_id) GROUP BY 1, 2)
SELECT c AS cohort_month, k::INTEGER AS month_number, cells.n AS cohort_size, coalesce(active.n, 0) AS active_customers, coalesce(active.n, 0) / cells.n AS retention
FROM cells LEFT JOIN active USING (c, k)
