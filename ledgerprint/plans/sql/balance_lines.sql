-- Lines of each request's account-balance section.
WITH b AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn FROM balance_snapshots
),
t AS (
  SELECT request_id, coalesce(fund_short_name, ' ') AS fund,
    CAST(round(sum(coalesce(employee_balance, 0)), 2) AS DECIMAL(18,2)) AS employee_balance,
    CAST(round(sum(coalesce(automatic_balance, 0)), 2) AS DECIMAL(18,2)) AS automatic_balance,
    CAST(round(sum(coalesce(matching_balance, 0)), 2) AS DECIMAL(18,2)) AS matching_balance,
    CAST(round(sum(coalesce(act_bal_row_total, 0)), 2) AS DECIMAL(18,2)) AS act_bal_row_total
  FROM balance_snapshots GROUP BY request_id, coalesce(fund_short_name, ' ')
),
r AS (SELECT DISTINCT request_id FROM balance_snapshots),
lines AS (
  SELECT request_id, 0 AS section, rn, '' AS sort_text, 'balance' AS line_type, post_date1 AS post_date,
         pay_date1 AS pay_date,
         CASE WHEN rn = 1 THEN 'Current Account Balance' ELSE coalesce(activity1, ' ') END AS activity_text,
         coalesce(ae1, ' ') AS ae, coalesce(rv1, ' ') AS rv,
         CASE WHEN rn = 1 THEN coalesce(fund_short_name, ' ') ELSE '' END AS fund_text,
         coalesce(employee_balance, 0) AS employee_balance,
         coalesce(automatic_balance, 0) AS automatic_balance,
         coalesce(matching_balance, 0) AS matching_balance,
         coalesce(act_bal_row_total, 0) AS act_bal_row_total
  FROM b
  UNION ALL
  SELECT request_id, 1, 0, '', 'separator', NULL, NULL, '********', NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM r
  UNION ALL
  SELECT request_id, 2, 0, fund, 'fund_total', NULL, NULL, NULL, NULL, NULL, fund, employee_balance, automatic_balance, matching_balance, act_bal_row_total FROM t
  UNION ALL
  SELECT request_id, 3, 0, '', 'separator', NULL, NULL, '********', NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM r
)
SELECT request_id AS "REQUEST_ID",
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY section, rn, sort_text COLLATE "C") AS INTEGER) AS "LINE_NO",
       line_type AS "LINE_TYPE", post_date AS "POST_DATE", pay_date AS "PAY_DATE",
       activity_text AS "ACTIVITY_TEXT", ae AS "AE", rv AS "RV", fund_text AS "FUND_TEXT",
       CAST(employee_balance AS DECIMAL(18,2)) AS "EMPLOYEE", CAST(automatic_balance AS DECIMAL(18,2)) AS "AUTOMATIC",
       CAST(matching_balance AS DECIMAL(18,2)) AS "MATCHING", CAST(act_bal_row_total AS DECIMAL(18,2)) AS "ROW_TOTAL"
FROM lines
