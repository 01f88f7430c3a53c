-- uses: _claims_silver
, p AS (SELECT CAST(least(floor(premium / 100), 20) AS INTEGER) AS bucket, pol_issue_date >= DATE '2022-01-01' AS cur FROM silver_policies WHERE premium IS NOT NULL AND pol_issue_date IS NOT NULL), c AS (SELECT b.bucket, count(p.bucket) FILTER (WHERE NOT p.cur) AS baseline_count, count(p.bucket) FILTER (WHERE p.cur) AS current_count FROM range(0, 21) b(bucket) LEFT JOIN p ON p.bucket = b.bucket GROUP BY b.bucket), s AS (SELECT *, CASE WHEN sum(baseline_count) OVER () > 0 THEN baseline_count / sum(baseline_count) OVER () ELSE 0.0 END AS baseline_share, CASE WHEN sum(current_count) OVER () > 0 THEN current_count / sum(current_count) OVER () ELSE 0.0 END AS current_share FROM c) SELECT CAST(bucket AS INTEGER) AS bucket, baseline_count, current_count, baseline_share, current_share, (current_share - baseline_share) * ln(greatest(current_share, 0.0001) / greatest(baseline_share, 0.0001)) AS psi_term FROM s
