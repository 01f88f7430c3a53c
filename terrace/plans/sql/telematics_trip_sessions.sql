WITH txt AS (
    SELECT CASE WHEN json_valid(try(decode(data))) THEN try(decode(data)) END AS j, sequenceNumber FROM telematics_records
), dec AS (
    SELECT json_extract_string(j, '$.chassis_no') AS chassis_no,
           try_strptime(json_extract_string(j, '$.event_timestamp'), '%Y-%m-%d %H:%M:%S') AS event_timestamp,
           sequenceNumber AS sequence_number,
           TRY_CAST(json_extract_string(j, '$.speed') AS DOUBLE) AS speed
    FROM txt
), r AS (
    SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL OR epoch(event_timestamp) - epoch(lag(event_timestamp) OVER w) > 1800 THEN 1 ELSE 0 END AS n
    FROM dec WHERE chassis_no IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY chassis_no ORDER BY event_timestamp, sequence_number)
), t AS (
    SELECT *, CAST(sum(n) OVER (PARTITION BY chassis_no ORDER BY event_timestamp, sequence_number RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS trip_no FROM r
)
SELECT chassis_no, trip_no, min(event_timestamp) AS trip_start, max(event_timestamp) AS trip_end, count(*) AS n_readings,
       avg(speed) AS mean_speed, max(speed) AS max_speed
FROM t GROUP BY chassis_no, trip_no
