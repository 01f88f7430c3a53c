-- uses: _claims_silver
SELECT h.customer_id, coalesce(s.np, 0) AS n_policies, coalesce(s.nc, 0) AS n_claims, CASE WHEN coalesce(s.nc, 0) > 0 THEN s.ns / s.nc ELSE 0.0 END AS suspicious_share, CASE WHEN coalesce(s.nc, 0) > 0 THEN s.nn / s.nc ELSE 0.0 END AS night_share FROM silver_policyholders h LEFT JOIN (SELECT p.cust_id, count(DISTINCT p.policy_no) AS np, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS nc, CAST(coalesce(sum(c.ns), 0) AS DOUBLE) AS ns, CAST(coalesce(sum(c.nn), 0) AS DOUBLE) AS nn FROM silver_policies p LEFT JOIN (SELECT policy_no, count(*) AS n, count(*) FILTER (WHERE suspicious_activity) AS ns, count(*) FILTER (WHERE incident_hour BETWEEN 0 AND 4) AS nn FROM silver_claims GROUP BY policy_no) c ON p.policy_no = c.policy_no WHERE p.cust_id IS NOT NULL GROUP BY p.cust_id) s ON CAST(h.customer_id AS DOUBLE) = s.cust_id
