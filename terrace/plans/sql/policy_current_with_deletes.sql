-- uses: _claims_silver
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_no ORDER BY pol_issue_date DESC, change_seq DESC) AS rn FROM policy_log WHERE policy_no IS NOT NULL) WHERE rn = 1 AND upper(trim(change_op)) <> 'DELETE'
