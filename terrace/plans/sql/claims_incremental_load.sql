-- uses: _claims_silver
, run1 AS (SELECT * FROM policy_log WHERE policy_no IS NOT NULL AND ingested_at <= TIMESTAMP '2024-01-01 00:00:00'), t1 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_no ORDER BY pol_issue_date DESC, change_seq DESC) AS rn FROM run1) WHERE rn = 1), d2 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_no ORDER BY pol_issue_date DESC, change_seq DESC) AS rn FROM policy_log WHERE policy_no IS NOT NULL AND pol_issue_date > (SELECT max(pol_issue_date) FROM run1)) WHERE rn = 1) SELECT * FROM t1 WHERE policy_no NOT IN (SELECT policy_no FROM d2) UNION ALL SELECT * FROM d2
