-- Source, bucket, key and object URI of every file-arrival event.
WITH e AS (
  SELECT event_id, received_at, body,
         CASE WHEN json_valid(body) THEN json_type(body, '$.event') = 'OBJECT' ELSE false END AS has_event,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.event.source') END AS source,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.event.detail.requestParameters.bucketName') END AS bucket,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.event.detail.requestParameters.key') END AS object_key
  FROM file_events
)
SELECT event_id AS "EVENT_ID", received_at AS "RECEIVED_AT", source AS "SOURCE", bucket AS "BUCKET",
       object_key AS "OBJECT_KEY", 's3://' || bucket || '/' || object_key AS "URI"
FROM e
