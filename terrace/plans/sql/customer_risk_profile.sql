-- uses: _claims_silver
SELECT h.customer_id, h.name, h.borough, h.neighborhood, coalesce(s.total_policies, 0) AS total_policies, s.total_premium_paid, coalesce(s.total_claims, 0) AS total_claims, CAST(coalesce(s.total_claimed_amount, 0) AS BIGINT) AS total_claimed_amount, CASE WHEN coalesce(s.total_claims, 0) = 0 THEN 'No Claims' WHEN s.total_claims <= 2 THEN 'Low Risk' WHEN s.total_claims <= 5 THEN 'Medium Risk' ELSE 'High Risk' END AS risk_category FROM silver_policyholders h LEFT JOIN (SELECT p.cust_id, count(DISTINCT p.policy_no) AS total_policies, sum(p.premium) AS total_premium_paid, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS total_claims, coalesce(sum(c.amt), 0) AS total_claimed_amount FROM silver_policies p LEFT JOIN (SELECT policy_no, count(*) AS n, sum(total) AS amt FROM silver_claims GROUP BY policy_no) c ON p.policy_no = c.policy_no WHERE p.cust_id IS NOT NULL GROUP BY p.cust_id) s ON CAST(h.customer_id AS DOUBLE) = s.cust_id
