-- uses: _claims_silver
, v AS (SELECT quantile_cont(change_seq, 0.25) AS v1, max(change_seq) AS v2 FROM policy_changes), b AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_no ORDER BY pol_issue_date DESC, change_seq DESC) AS rn FROM policy_log WHERE policy_no IS NOT NULL AND change_seq <= (SELECT v1 FROM v)) WHERE rn = 1 AND upper(trim(change_op)) <> 'DELETE'), a AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_no ORDER BY pol_issue_date DESC, change_seq DESC) AS rn FROM policy_log WHERE policy_no IS NOT NULL AND change_seq <= (SELECT v2 FROM v)) WHERE rn = 1 AND upper(trim(change_op)) <> 'DELETE') SELECT coalesce(b.policy_no, a.policy_no) AS policy_no, CASE WHEN b.policy_no IS NULL THEN 'insert' WHEN a.policy_no IS NULL THEN 'delete' ELSE 'update' END AS change_type, b.premium AS premium_before, a.premium AS premium_after, b.pol_issue_date AS pol_issue_date_before, a.pol_issue_date AS pol_issue_date_after FROM b FULL OUTER JOIN a ON b.policy_no = a.policy_no WHERE b.policy_no IS NULL OR a.policy_no IS NULL OR (b.cust_id IS DISTINCT FROM a.cust_id OR b.policytype IS DISTINCT FROM a.policytype OR b.pol_issue_date IS DISTINCT FROM a.pol_issue_date OR b.pol_eff_date IS DISTINCT FROM a.pol_eff_date OR b.pol_expiry_date IS DISTINCT FROM a.pol_expiry_date OR b.make IS DISTINCT FROM a.make OR b.model IS DISTINCT FROM a.model OR b.model_year IS DISTINCT FROM a.model_year OR b.chassis_no IS DISTINCT FROM a.chassis_no OR b.use_of_vehicle IS DISTINCT FROM a.use_of_vehicle OR b.product IS DISTINCT FROM a.product OR b.sum_insured IS DISTINCT FROM a.sum_insured OR b.premium IS DISTINCT FROM a.premium OR b.deductable IS DISTINCT FROM a.deductable)
