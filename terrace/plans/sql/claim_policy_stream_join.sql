SELECT c.claim_no, c.policy_no, c.change_seq AS claim_change_seq, p.change_seq AS policy_change_seq, c.claim_date,
       p.pol_issue_date, c.total, p.premium
FROM (SELECT DISTINCT * FROM claim_changes) c
JOIN (SELECT DISTINCT * FROM policy_changes) p ON c.policy_no = p.policy_no
