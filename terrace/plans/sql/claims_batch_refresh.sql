-- uses: _claims_silver
, sc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY claim_no ORDER BY claim_date DESC, change_seq DESC) AS rn FROM claim_log WHERE claim_no IS NOT NULL) WHERE rn = 1) SELECT CAST(date_trunc('month', claim_date) AS TIMESTAMP) AS claim_month, count(*) AS claim_count, CAST(sum(total) AS BIGINT) AS total_claim_amount, avg(total) AS avg_claim_amount, CAST(sum(injury) AS BIGINT) AS total_injury_amount, CAST(sum(property) AS BIGINT) AS total_property_amount, CAST(sum(vehicle) AS BIGINT) AS total_vehicle_amount, count(DISTINCT policy_no) AS unique_policies FROM sc GROUP BY 1
