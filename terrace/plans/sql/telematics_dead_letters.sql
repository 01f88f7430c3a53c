-- uses: _telematics
SELECT data, partitionKey, stream, shardId, sequenceNumber, approximateArrivalTimestamp, reason FROM (
    SELECT *, CASE WHEN txt IS NULL THEN 'invalid_utf8'
                   WHEN NOT CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END THEN 'invalid_json' END AS reason
    FROM tm_text)
WHERE reason IS NOT NULL
