-- All four statement levels of every accepted request.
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
)
SELECT request_id AS "REQUEST_ID", part_ssn AS "PART_SSN",
       CASE WHEN grouping(post_date, activity, fund, ae, rv) = 0 THEN 'detail'
            WHEN grouping(post_date, activity, fund, ae, rv) = 7 THEN 'subtotal'
            WHEN grouping(post_date, activity, fund, ae, rv) = 27 THEN 'fund_total'
            ELSE 'grand_total' END AS "LINE_TYPE",
       post_date AS "POST_DATE", activity AS "ACTIVITY", fund AS "FUND", ae AS "AE", rv AS "RV",
       CAST(round(sum(employee), 2) AS DECIMAL(18,2)) AS "EMPLOYEE", CAST(round(sum(automatic), 2) AS DECIMAL(18,2)) AS "AUTOMATIC",
       CAST(round(sum(matching), 2) AS DECIMAL(18,2)) AS "MATCHING", CAST(round(sum(row_total), 2) AS DECIMAL(18,2)) AS "ROW_TOTAL"
FROM rows
GROUP BY GROUPING SETS ((request_id, part_ssn, post_date, activity, fund, ae, rv),
                        (request_id, part_ssn, post_date, activity),
                        (request_id, part_ssn, fund),
                        (request_id, part_ssn))
