-- uses: _telematics
SELECT * FROM tm_bronze
