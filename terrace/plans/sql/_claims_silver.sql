policy_log AS (
    SELECT policy_no, cust_id, policytype, pol_issue_date, pol_eff_date, pol_expiry_date, make, model, model_year, chassis_no,
           use_of_vehicle, product, sum_insured, premium, deductable, change_op, change_seq, ingested_at, source_file
    FROM policy_changes
),
silver_policies AS (
    SELECT policy_no, cust_id, policytype, pol_issue_date, pol_eff_date, pol_expiry_date, make, model, model_year, chassis_no,
           use_of_vehicle, product, sum_insured, abs(premium) AS premium, deductable, change_op, change_seq, ingested_at, source_file
    FROM (SELECT *, row_number() OVER (PARTITION BY policy_no ORDER BY pol_issue_date DESC NULLS LAST, change_seq DESC NULLS LAST) AS rn
          FROM policy_log WHERE policy_no IS NOT NULL)
    WHERE rn = 1
),
claim_log AS (
    SELECT claim_no, policy_no, claim_date, months_as_customer, injury, property, vehicle, total, collision_type,
           number_of_vehicles_involved, age AS driver_age, insured_relationship, license_issue_date, "date" AS incident_date,
           "hour" AS incident_hour, "type" AS incident_type, severity AS incident_severity, number_of_witnesses,
           suspicious_activity, change_op, change_seq, ingested_at, source_file
    FROM claim_changes
),
silver_claims AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY claim_no, policy_no ORDER BY claim_date DESC NULLS LAST, change_seq DESC NULLS LAST) AS rn
        FROM claim_log WHERE claim_no IS NOT NULL)
    WHERE rn = 1
),
holder_named AS (
    SELECT *, CASE WHEN len(string_split(trim(name), ',')) = 2
                   THEN array_to_string(list_transform(string_split(trim(string_split(trim(name), ',')[2]), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')
                        || ' ' ||
                        array_to_string(list_transform(string_split(trim(string_split(trim(name), ',')[1]), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')
                   ELSE array_to_string(list_transform(string_split(trim(name), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS norm_name
    FROM policyholder_changes
),
silver_policyholders AS (
    SELECT customer_id, try_strptime(date_of_birth, '%d-%m-%Y')::DATE AS date_of_birth, borough, neighborhood, zip_code,
           string_split(norm_name, ' ')[1] AS firstname, string_split(norm_name, ' ')[2] AS lastname, norm_name AS name,
           borough || ', ' || zip_code AS address, change_op, change_seq, ingested_at, source_file
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC NULLS LAST, change_seq DESC NULLS LAST) AS rn
          FROM holder_named WHERE customer_id IS NOT NULL)
    WHERE rn = 1
)
