-- Per-fund totals of each request's balance snapshot.
SELECT request_id AS "REQUEST_ID", coalesce(fund_short_name, ' ') AS "FUND_SUM",
  CAST(round(sum(coalesce(employee_balance, 0)), 2) AS DECIMAL(18,2)) AS "EMPLOYEE_BALANCE_TOTAL",
  CAST(round(sum(coalesce(automatic_balance, 0)), 2) AS DECIMAL(18,2)) AS "AUTOMATIC_BALANCE_TOTAL",
  CAST(round(sum(coalesce(matching_balance, 0)), 2) AS DECIMAL(18,2)) AS "MATCHING_BALANCE_TOTAL",
  CAST(round(sum(coalesce(act_bal_row_total, 0)), 2) AS DECIMAL(18,2)) AS "ACT_BAL_ROW_TOTAL"
FROM balance_snapshots GROUP BY request_id, coalesce(fund_short_name, ' ')
