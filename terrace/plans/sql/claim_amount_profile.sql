-- uses: _claims_silver
SELECT 'count' AS summary, CAST(count(total) AS DOUBLE) AS total, CAST(count(injury) AS DOUBLE) AS injury, CAST(count(property) AS DOUBLE) AS property, CAST(count(vehicle) AS DOUBLE) AS vehicle, CAST(count(driver_age) AS DOUBLE) AS driver_age FROM silver_claims UNION ALL SELECT 'mean', avg(total), avg(injury), avg(property), avg(vehicle), avg(driver_age) FROM silver_claims UNION ALL SELECT 'stddev', stddev_samp(total), stddev_samp(injury), stddev_samp(property), stddev_samp(vehicle), stddev_samp(driver_age) FROM silver_claims UNION ALL SELECT 'min', min(total), min(injury), min(property), min(vehicle), min(driver_age) FROM silver_claims UNION ALL SELECT 'max', max(total), max(injury), max(property), max(vehicle), max(driver_age) FROM silver_claims
