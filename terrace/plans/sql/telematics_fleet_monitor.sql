-- uses: _telematics
SELECT time_bucket(INTERVAL 15 MINUTE, event_timestamp) AS window_start, count(DISTINCT chassis_no) AS n_vehicles,
       count(*) AS n_readings, avg(speed) AS mean_speed, max(speed) AS max_speed
FROM (SELECT DISTINCT ON (stream_metadata.sequenceNumber) * FROM tm_silver WHERE event_timestamp IS NOT NULL)
GROUP BY 1
