-- uses: _claims_silver
SELECT 'valid_claim_number' AS rule, count(*) AS n_rows, count(*) FILTER (WHERE claim_no IS NULL) AS n_failed FROM claim_log UNION ALL SELECT 'valid_incident_hour', count(*), count(*) FILTER (WHERE NOT coalesce(incident_hour BETWEEN 0 AND 23, false)) FROM claim_log
