-- uses: _retail_silver
, days AS (
    SELECT CAST(d AS DATE) AS dt FROM (SELECT min(dt) AS lo, max(dt) AS hi FROM silver_order_items),
         generate_series(lo, hi, INTERVAL 1 DAY) AS t(d)
), counts AS (
    SELECT days.dt, coalesce(c.n, 0) AS n_lines FROM days LEFT JOIN
      (SELECT dt, count(*) AS n FROM silver_order_items WHERE dt IS NOT NULL GROUP BY dt) c USING (dt)
), w AS (
    SELECT dt, n_lines,
           count(*) OVER t AS k, avg(n_lines) OVER t AS m, stddev_pop(n_lines) OVER t AS s
    FROM counts WINDOW t AS (ORDER BY dt ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT dt, n_lines, CASE WHEN k >= 7 THEN m END AS trailing_mean, CASE WHEN k >= 7 THEN s END AS trailing_stddev,
       coalesce(k >= 7 AND abs(n_lines - m) > 3 * s, false) AS is_anomaly
FROM w
