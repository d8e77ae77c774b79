-- US/Central run date, time and date parts of each request's time.
WITH t AS (SELECT request_id, timezone('US/Central', requested_at) AS local FROM report_requests)
SELECT request_id AS "REQUEST_ID", strftime(local, '%d/%m/%y') AS "RUN_DATE",
       strftime(local, '%H:%M:%S') AS "RUN_TIME", strftime(local, '%Y') AS "RUN_YEAR",
       strftime(local, '%m') AS "RUN_MONTH", strftime(local, '%d') AS "RUN_DAY"
FROM t
