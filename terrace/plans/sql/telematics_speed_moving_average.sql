-- uses: _telematics
SELECT chassis_no, event_timestamp, stream_metadata.sequenceNumber AS sequence_number, speed, avg(speed) OVER (PARTITION BY chassis_no ORDER BY event_timestamp, stream_metadata.sequenceNumber ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS moving_avg_speed FROM tm_silver WHERE chassis_no IS NOT NULL AND event_timestamp IS NOT NULL
