-- uses: _claims_silver
SELECT product, policytype, count(*) AS policy_count, sum(sum_insured) AS total_sum_insured, sum(premium) AS total_premium, avg(premium) AS avg_premium, avg(deductable) AS avg_deductable, count(DISTINCT make) AS distinct_makes FROM silver_policies GROUP BY product, policytype
