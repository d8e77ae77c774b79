-- Statement lines of every accepted request: detail, activity subtotals, fund
-- totals and a grand total, numbered in printed order.
WITH accepted AS (
  SELECT q.request_id, q.part_ssn, q.post_date_start, q.post_date_end
  FROM report_requests q JOIN report_routes r ON q.report_code = r.report_code
  WHERE q.part_ssn IS NOT NULL AND q.post_date_start IS NOT NULL AND q.post_date_end IS NOT NULL
),
rows AS (
  SELECT a.request_id, a.part_ssn, l.post_date,
         coalesce(l.activity, ' ') AS activity, coalesce(l.fund, ' ') AS fund,
         coalesce(l.ae, ' ') AS ae, coalesce(l.rv, ' ') AS rv,
         coalesce(l.employee, 0) AS employee, coalesce(l.automatic, 0) AS automatic,
         coalesce(l.matching, 0) AS matching, coalesce(l.row_total, 0) AS row_total
  FROM accepted a JOIN ledger_entries l
    ON l.part_ssn = a.part_ssn AND l.post_date BETWEEN a.post_date_start AND a.post_date_end
),
levels AS (
  SELECT request_id, part_ssn, 'detail' AS line_type, post_date, activity, fund, ae, rv,
         sum(employee) AS employee, sum(automatic) AS automatic, sum(matching) AS matching,
         sum(row_total) AS row_total
  FROM rows GROUP BY request_id, part_ssn, post_date, activity, fund, ae, rv
  UNION ALL
  SELECT request_id, part_ssn, 'subtotal', post_date, activity, NULL, NULL, NULL,
         sum(employee), sum(automatic), sum(matching), sum(row_total)
  FROM rows GROUP BY request_id, part_ssn, post_date, activity
  UNION ALL
  SELECT request_id, part_ssn, 'fund_total', NULL, NULL, fund, NULL, NULL,
         sum(employee), sum(automatic), sum(matching), sum(row_total)
  FROM rows GROUP BY request_id, part_ssn, fund
  UNION ALL
  SELECT request_id, part_ssn, 'grand_total', NULL, NULL, NULL, NULL, NULL,
         sum(employee), sum(automatic), sum(matching), sum(row_total)
  FROM rows GROUP BY request_id, part_ssn
)
SELECT request_id AS "REQUEST_ID", part_ssn AS "PART_SSN",
       CAST(row_number() OVER (
         PARTITION BY request_id
         ORDER BY CASE line_type WHEN 'fund_total' THEN 1 WHEN 'grand_total' THEN 2 ELSE 0 END,
                  strftime(post_date, '%Y-%m-%d') || '~' || activity || '~' COLLATE "C",
                  CASE WHEN line_type = 'subtotal' THEN 1 ELSE 0 END,
                  fund COLLATE "C", ae COLLATE "C", rv COLLATE "C") AS INTEGER) AS "LINE_NO",
       line_type AS "LINE_TYPE", post_date AS "POST_DATE", activity AS "ACTIVITY", fund AS "FUND",
       ae AS "AE", rv AS "RV",
       CAST(round(employee, 2) AS DECIMAL(18,2)) AS "EMPLOYEE",
       CAST(round(automatic, 2) AS DECIMAL(18,2)) AS "AUTOMATIC",
       CAST(round(matching, 2) AS DECIMAL(18,2)) AS "MATCHING",
       CAST(round(row_total, 2) AS DECIMAL(18,2)) AS "ROW_TOTAL"
FROM levels
