-- Every request with the job its report code routes to, or NULL.
SELECT q.request_id AS "REQUEST_ID", q.requested_at AS "REQUESTED_AT", q.part_ssn AS "PART_SSN",
       q.report_code AS "REPORT_CODE", q.post_date_start AS "POST_DATE_START",
       q.post_date_end AS "POST_DATE_END", r.job_name AS "JOB_NAME"
FROM report_requests q LEFT JOIN report_routes r ON q.report_code = r.report_code
