-- uses: _claims_silver
SELECT h.customer_id, h.address, struct_pack(latitude := g.latitude, longitude := g.longitude) AS lat_long FROM silver_policyholders h LEFT JOIN gazetteer g ON h.address = g.address
