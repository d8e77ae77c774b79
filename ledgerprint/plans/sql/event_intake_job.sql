-- Object-store events turned into routed requests, each event once.
WITH l AS (
  SELECT path, content,
         regexp_split_to_array(content, '\r\n|\r|\n') AS parts,
         CASE WHEN content = '' THEN 0
              WHEN regexp_matches(content, '[\r\n]$') THEN len(regexp_split_to_array(content, '\r\n|\r|\n')) - 1
              ELSE len(regexp_split_to_array(content, '\r\n|\r|\n')) END AS line_count
  FROM trigger_files
),
r AS (SELECT path, line_count, CASE WHEN line_count >= 2 THEN parts[2] END AS record FROM l),
f AS (
  SELECT path, line_count, record,
         CASE WHEN record IS NULL THEN NULL
              WHEN record = '' THEN []
              WHEN starts_with(record, '"') THEN string_split(
                  replace(regexp_extract(record, '^"((?:[^"]|"")*)', 1), '""', '"')
                  || regexp_extract(record, '^"(?:[^"]|"")*"?([^|]*)', 1), ',')
              ELSE string_split(regexp_extract(record, '^([^|]*)', 1), ',') END AS fields
  FROM r
),
p AS (
  SELECT path, record, fields, coalesce(len(fields), 0) AS field_count,
         fields[5] AS part_ssn, fields[6] AS report_code, fields[7] AS start_text, fields[8] AS end_text,
         CASE WHEN regexp_matches(fields[7], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(fields[7], '%Y-%m-%d') AS DATE) END AS post_date_start,
         CASE WHEN regexp_matches(fields[8], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(fields[8], '%Y-%m-%d') AS DATE) END AS post_date_end
  FROM f
),
q AS (
  SELECT p.*, rt.job_name,
         CASE WHEN record IS NULL OR record = '' THEN 'no_record'
              WHEN field_count < 8 THEN 'too_few_fields'
              WHEN rt.job_name IS NULL THEN 'unknown_report_code'
              WHEN post_date_start IS NULL OR post_date_end IS NULL THEN 'bad_date' END AS reason
  FROM p LEFT JOIN report_routes rt ON p.report_code = rt.report_code
),
e AS (
  SELECT event_id, received_at, body,
         CASE WHEN json_valid(body) THEN json_type(body, '$.event') = 'OBJECT' ELSE false END AS has_event,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.event.source') END AS source,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.event.detail.requestParameters.bucketName') END AS bucket,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.event.detail.requestParameters.key') END AS object_key
  FROM file_events
),
k AS (
  SELECT DISTINCT event_id, received_at, 's3://' || bucket || '/' || object_key AS trigger_file
  FROM e WHERE coalesce(has_event, false) AND coalesce(source, 'unknown') = 'aws:s3'
)
SELECT k.event_id AS "EVENT_ID", k.received_at AS "RECEIVED_AT", k.trigger_file AS "TRIGGER_FILE",
       q.part_ssn AS "PART_SSN", q.report_code AS "REPORT_CODE", q.post_date_start AS "POST_DATE_START",
       q.post_date_end AS "POST_DATE_END", q.job_name AS "JOB_NAME",
       CASE WHEN q.path IS NULL THEN 'no_record' ELSE q.reason END AS "REASON"
FROM k LEFT JOIN q ON q.path = k.trigger_file
