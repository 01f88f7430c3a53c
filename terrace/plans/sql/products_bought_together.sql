-- uses: _retail_silver, _retail_gold
, lines AS (SELECT DISTINCT transaction_id AS o, product_id AS p FROM fact_order_items WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL),
orders AS (SELECT p, count(*) AS n FROM lines GROUP BY p),
pairs AS (SELECT a.p AS a, b.p AS b, count(*) AS n FROM lines a JOIN lines b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2)
SELECT a AS product_a, b AS product_b, pairs.n AS orders_together, x.n AS orders_a, y.n AS orders_b,
       pairs.n * (SELECT count(DISTINCT o) FROM lines)::DOUBLE / (x.n * y.n) AS lift
FROM pairs JOIN orders x ON x.p = a JOIN orders y ON y.p = b
