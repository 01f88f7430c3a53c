-- uses: _claims_silver
SELECT CAST(date_trunc('month', claim_date) AS TIMESTAMP) AS claim_month, incident_severity, count(*) AS n_claims, avg(datediff('day', incident_date, claim_date)) AS mean_lag_days, CAST(min(datediff('day', incident_date, claim_date)) AS INTEGER) AS min_lag_days, CAST(max(datediff('day', incident_date, claim_date)) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE datediff('day', incident_date, claim_date) > 30) AS n_late FROM silver_claims GROUP BY 1, 2
