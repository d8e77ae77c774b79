-- Ledger rows of each accepted request's participant inside its period.
WITH accepted AS (
  SELECT q.request_id, q.part_ssn, q.post_date_start, q.post_date_end
  FROM report_requests q JOIN report_routes r ON q.report_code = r.report_code
  WHERE q.part_ssn IS NOT NULL AND q.post_date_start IS NOT NULL AND q.post_date_end IS NOT NULL
)
SELECT a.request_id AS "REQUEST_ID", l.entry_id AS "ENTRY_ID", l.part_ssn AS "PART_SSN", l.post_date AS "POST_DATE", l.pay_date AS "PAY_DATE", l.activity AS "ACTIVITY", l.fund AS "FUND", l.ae AS "AE", l.rv AS "RV", l.employee AS "EMPLOYEE", l.automatic AS "AUTOMATIC", l.matching AS "MATCHING", l.row_total AS "ROW_TOTAL", l.loaded_at AS "LOADED_AT"
FROM accepted a JOIN ledger_entries l
  ON l.part_ssn = a.part_ssn AND l.post_date BETWEEN a.post_date_start AND a.post_date_end
