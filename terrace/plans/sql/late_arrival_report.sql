SELECT 'policy_changes' AS table_name, CAST(ingested_at AS DATE) AS ingest_date, count(*) AS n_rows,
       count(*) FILTER (WHERE datediff('day', pol_issue_date, CAST(ingested_at AS DATE)) > 7) AS n_late,
       CAST(max(CASE WHEN datediff('day', pol_issue_date, CAST(ingested_at AS DATE)) > 7 THEN datediff('day', pol_issue_date, CAST(ingested_at AS DATE)) END) AS INTEGER) AS max_lag_days
FROM policy_changes GROUP BY 2
UNION ALL
SELECT 'claim_changes', CAST(ingested_at AS DATE), count(*),
       count(*) FILTER (WHERE datediff('day', claim_date, CAST(ingested_at AS DATE)) > 7),
       CAST(max(CASE WHEN datediff('day', claim_date, CAST(ingested_at AS DATE)) > 7 THEN datediff('day', claim_date, CAST(ingested_at AS DATE)) END) AS INTEGER)
FROM claim_changes GROUP BY 2
