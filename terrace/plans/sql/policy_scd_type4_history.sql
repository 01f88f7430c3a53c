-- uses: _claims_silver
, log AS (SELECT DISTINCT * FROM policy_log WHERE policy_no IS NOT NULL),
cur AS (
    SELECT change_seq FROM (SELECT *, row_number() OVER (PARTITION BY policy_no ORDER BY pol_issue_date DESC, change_seq DESC) AS rn FROM log)
    WHERE rn = 1 AND upper(trim(change_op)) <> 'DELETE'
)
SELECT log.*, log.change_seq IN (SELECT change_seq FROM cur) AS is_current FROM log
