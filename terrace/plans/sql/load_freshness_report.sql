-- uses: _claims_silver
SELECT table_name, last_load_timestamp, CAST(datediff('day', CAST(last_load_timestamp AS DATE), DATE '2026-04-01') AS INTEGER) AS days_since_load FROM (SELECT 'policy_changes' AS table_name, max(ingested_at) AS last_load_timestamp FROM policy_changes UNION ALL SELECT 'claim_changes', max(ingested_at) FROM claim_changes UNION ALL SELECT 'policyholder_changes', max(ingested_at) FROM policyholder_changes) WHERE datediff('day', CAST(last_load_timestamp AS DATE), DATE '2026-04-01') > 1
