-- uses: _claims_silver
, m AS (SELECT CAST(d AS DATE) AS month_start FROM (SELECT date_trunc('month', min(pol_eff_date)) AS lo, date_trunc('month', max(pol_eff_date)) AS hi FROM silver_policies), generate_series(lo, hi, INTERVAL 1 MONTH) AS t(d)) SELECT m.month_start, count(p.policy_no) AS policies_in_force, CAST(coalesce(sum(CAST(p.premium AS DECIMAL(38,10))), 0) AS DOUBLE) AS premium_in_force FROM m LEFT JOIN silver_policies p ON p.pol_eff_date <= m.month_start AND (p.pol_expiry_date IS NULL OR p.pol_expiry_date >= m.month_start) GROUP BY m.month_start
