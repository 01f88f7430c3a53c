-- uses: _claims_silver
SELECT chassis_no, policy_no, pol_eff_date, pol_expiry_date, CAST(row_number() OVER w AS INTEGER) AS renewal_no, lag(policy_no) OVER w AS previous_policy_no, CAST(datediff('day', lag(pol_expiry_date) OVER w, pol_eff_date) AS INTEGER) AS gap_days FROM silver_policies WHERE chassis_no IS NOT NULL AND pol_eff_date IS NOT NULL WINDOW w AS (PARTITION BY chassis_no ORDER BY pol_eff_date, policy_no)
