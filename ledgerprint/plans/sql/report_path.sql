-- Document path of every request for a run at 2026-07-01 12:00 UTC, PDF.
WITH t AS (SELECT timezone('US/Central', TIMESTAMPTZ '2026-07-01 12:00:00+00') AS local)
SELECT q.request_id AS "REQUEST_ID",
       CASE WHEN q.part_ssn IS NOT NULL THEN
         'year=' || strftime(t.local, '%Y') || '/month=' || strftime(t.local, '%m') || '/day='
         || strftime(t.local, '%d') || '/Report_' || regexp_replace(q.part_ssn, '[ /]', '_', 'g')
         || '_' || CAST(q.request_id AS VARCHAR) || '.pdf' END AS "PATH"
FROM report_requests q, t
