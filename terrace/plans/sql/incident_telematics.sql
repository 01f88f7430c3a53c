-- uses: _claims_silver, _telematics
, readings AS (
    SELECT DISTINCT chassis_no, event_timestamp, speed, latitude, longitude, stream_metadata.sequenceNumber AS seq
    FROM tm_silver WHERE event_timestamp IS NOT NULL
),
incidents AS (
    SELECT c.claim_no, c.policy_no, p.chassis_no, c.incident_date, c.incident_date + to_hours(c.incident_hour) AS incident_time
    FROM silver_claims c JOIN silver_policies p ON c.policy_no = p.policy_no
    WHERE c.incident_date IS NOT NULL AND c.incident_hour BETWEEN 0 AND 23 AND p.chassis_no IS NOT NULL
)
SELECT i.claim_no, i.policy_no, i.chassis_no, i.incident_time,
       count(r.seq) FILTER (r.event_timestamp::DATE = i.incident_date) AS readings_that_day,
       max(r.speed) FILTER (r.event_timestamp::DATE = i.incident_date) AS max_speed_that_day,
       max(r.event_timestamp) FILTER (r.event_timestamp < i.incident_time) AS last_seen,
       arg_max_null(r.speed, (r.event_timestamp, r.seq)) FILTER (r.event_timestamp < i.incident_time) AS last_speed,
       arg_max_null(r.latitude, (r.event_timestamp, r.seq)) FILTER (r.event_timestamp < i.incident_time) AS last_latitude,
       arg_max_null(r.longitude, (r.event_timestamp, r.seq)) FILTER (r.event_timestamp < i.incident_time) AS last_longitude
FROM incidents i LEFT JOIN readings r ON r.chassis_no = i.chassis_no
GROUP BY 1, 2, 3, 4
