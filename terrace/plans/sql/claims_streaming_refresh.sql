-- uses: _claims_silver, _telematics
, ccp AS (
    SELECT c.*, p.cust_id, p.policytype, p.pol_issue_date, p.pol_eff_date, p.pol_expiry_date, p.make, p.model, p.model_year,
           p.chassis_no, p.use_of_vehicle, p.product, p.sum_insured, p.premium, p.deductable, h.customer_id, h.date_of_birth,
           h.borough, h.neighborhood, h.zip_code, h.firstname, h.lastname, h.name, h.address
    FROM silver_claims c JOIN silver_policies p ON c.policy_no = p.policy_no
    JOIN silver_policyholders h ON p.cust_id = CAST(h.customer_id AS DOUBLE)
)
SELECT ccp.*, struct_pack(latitude := g.latitude, longitude := g.longitude) AS lat_long,
       s.telematics_speed, s.telematics_latitude, s.telematics_longitude
FROM ccp LEFT JOIN gazetteer g ON ccp.address = g.address
JOIN tm_summary s ON ccp.chassis_no = s.chassis_no
WHERE ccp.borough IS NOT NULL
