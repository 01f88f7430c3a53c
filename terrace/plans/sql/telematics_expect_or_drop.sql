-- uses: _telematics
SELECT * FROM tm_silver WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
