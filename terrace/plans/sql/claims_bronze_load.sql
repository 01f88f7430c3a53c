SELECT 'policy' AS table_name, (SELECT count(*) FROM policy_changes) AS row_count,
       list_sort(['policy_no', 'cust_id', 'policytype', 'pol_issue_date', 'pol_eff_date', 'pol_expiry_date', 'make', 'model', 'model_year',
                  'chassis_no', 'use_of_vehicle', 'product', 'sum_insured', 'premium', 'deductable', 'change_op', 'change_seq',
                  'ingested_at', 'source_file']) AS column_names
UNION ALL
SELECT 'claim', (SELECT count(*) FROM claim_changes),
       list_sort(['claim_no', 'policy_no', 'claim_date', 'months_as_customer', 'injury', 'property', 'vehicle', 'total', 'collision_type',
                  'number_of_vehicles_involved', 'driver_age', 'insured_relationship', 'license_issue_date', 'incident_date',
                  'incident_hour', 'incident_type', 'incident_severity', 'number_of_witnesses', 'suspicious_activity', 'change_op',
                  'change_seq', 'ingested_at', 'source_file'])
UNION ALL
SELECT 'customer', (SELECT count(*) FROM policyholder_changes),
       list_sort(['customer_id', 'date_of_birth', 'borough', 'neighborhood', 'zip_code', 'name', 'change_op', 'change_seq',
                  'ingested_at', 'source_file'])
