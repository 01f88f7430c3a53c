tm_text AS (
    SELECT *, try(decode(data)) AS txt FROM telematics_records
),
tm_bronze AS (
    SELECT json_extract_string(j, '$.chassis_no') AS chassis_no, json_extract_string(j, '$.latitude') AS latitude,
           json_extract_string(j, '$.longitude') AS longitude, json_extract_string(j, '$.event_timestamp') AS event_timestamp,
           json_extract_string(j, '$.speed') AS speed,
           struct_pack(partitionKey := partitionKey, stream := stream, shardId := shardId, sequenceNumber := sequenceNumber,
                       approximateArrivalTimestamp := approximateArrivalTimestamp) AS stream_metadata
    FROM (SELECT *, CASE WHEN json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j FROM tm_text)
),
tm_silver AS (
    SELECT chassis_no, TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude,
           try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S') AS event_timestamp, TRY_CAST(speed AS DOUBLE) AS speed, stream_metadata
    FROM tm_bronze
),
tm_summary AS (
    SELECT chassis_no, avg(speed) AS telematics_speed, avg(latitude) AS telematics_latitude, avg(longitude) AS telematics_longitude
    FROM tm_silver GROUP BY chassis_no
)
