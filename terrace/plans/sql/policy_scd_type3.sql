-- uses: _claims_silver
, kept AS (SELECT *, row_number() OVER (PARTITION BY policy_no ORDER BY pol_issue_date DESC, change_seq DESC) AS rn FROM policy_log WHERE policy_no IS NOT NULL AND upper(trim(change_op)) <> 'DELETE'), cur AS (SELECT * FROM kept WHERE rn = 1), prev AS (SELECT k.policy_no, k.premium, row_number() OVER (PARTITION BY k.policy_no ORDER BY k.pol_issue_date DESC, k.change_seq DESC) AS rp FROM kept k JOIN cur c ON k.policy_no = c.policy_no WHERE k.premium IS DISTINCT FROM c.premium) SELECT c.policy_no, c.product, c.policytype, c.pol_issue_date, c.premium AS current_premium, p.premium AS previous_premium FROM cur c LEFT JOIN (SELECT * FROM prev WHERE rp = 1) p ON c.policy_no = p.policy_no
