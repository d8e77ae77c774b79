-- Every request with its routed job, the first reason a statement run rejects it
-- for (unknown report code, a missing period bound, no participant), and its status.
SELECT q.request_id AS "REQUEST_ID", q.requested_at AS "REQUESTED_AT", q.part_ssn AS "PART_SSN",
       q.report_code AS "REPORT_CODE", q.post_date_start AS "POST_DATE_START",
       q.post_date_end AS "POST_DATE_END", r.job_name AS "JOB_NAME",
       CASE WHEN r.job_name IS NULL THEN 'unknown_report_code'
            WHEN q.post_date_start IS NULL OR q.post_date_end IS NULL THEN 'bad_date'
            WHEN q.part_ssn IS NULL THEN 'no_record' END AS "REASON",
       CASE WHEN r.job_name IS NULL OR q.post_date_start IS NULL OR q.post_date_end IS NULL
                 OR q.part_ssn IS NULL THEN 'rejected' ELSE 'published' END AS "STATUS"
FROM report_requests q LEFT JOIN report_routes r ON q.report_code = r.report_code
