-- uses: _claims_silver
, s AS (SELECT quantile_cont(change_seq, 0.5) AS s FROM policy_changes), tgt AS (SELECT * EXCLUDE (rn) FROM (SELECT * REPLACE (abs(premium) AS premium), row_number() OVER (PARTITION BY policy_no ORDER BY pol_issue_date DESC, change_seq DESC) AS rn FROM policy_log WHERE policy_no IS NOT NULL AND change_seq <= (SELECT s FROM s)) WHERE rn = 1), src AS (SELECT * EXCLUDE (rn) FROM (SELECT * REPLACE (abs(premium) AS premium), row_number() OVER (PARTITION BY policy_no ORDER BY pol_issue_date DESC, change_seq DESC) AS rn FROM policy_log WHERE policy_no IS NOT NULL AND change_seq > (SELECT s FROM s)) WHERE rn = 1) SELECT t.* REPLACE (s.premium AS premium, s.sum_insured AS sum_insured) FROM tgt t JOIN src s USING (policy_no) UNION ALL SELECT t.* FROM tgt t WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.policy_no = t.policy_no) UNION ALL SELECT s.* FROM src s WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE s.policy_no = t.policy_no)
