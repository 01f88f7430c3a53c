WITH erased AS (
    SELECT customer_id FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC, change_seq DESC) AS rn
                             FROM policyholder_changes WHERE customer_id IS NOT NULL)
    WHERE rn = 1 AND upper(trim(change_op)) = 'DELETE'
),
theirs AS (SELECT * FROM policy_changes WHERE CUST_ID IN (SELECT customer_id::DOUBLE FROM erased)),
counts AS (
    SELECT 'policyholder_changes' AS table_name, count(*) AS n, count(*) FILTER (customer_id IN (SELECT customer_id FROM erased)) AS removed, 0 AS blanked FROM policyholder_changes
    UNION ALL SELECT 'policy_changes', count(*), 0, (SELECT count(*) FROM theirs) FROM policy_changes
    UNION ALL SELECT 'claim_changes', count(*), 0, count(*) FILTER (policy_no IN (SELECT POLICY_NO FROM theirs WHERE POLICY_NO IS NOT NULL)) FROM claim_changes
    UNION ALL SELECT 'telematics_records', count(*), count(*) FILTER (partitionKey IN (SELECT CHASSIS_NO FROM theirs WHERE CHASSIS_NO IS NOT NULL)), 0 FROM telematics_records
)
SELECT table_name, n AS rows_before, removed::BIGINT AS rows_removed, blanked::BIGINT AS rows_blanked, (n - removed)::BIGINT AS rows_after FROM counts
