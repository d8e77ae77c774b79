-- Plan-year report lines: year rows with repeated years blanked, and run subtotals.
WITH n AS (
  SELECT request_id, seq, plan_year, activity, employee_contribution, agency_automatic, matching_dollar_contribution, row_total,
    coalesce(CASE WHEN regexp_matches(trim(employee_contribution, ' ' || chr(9) || chr(10) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
    THEN CAST(round(TRY_CAST(trim(employee_contribution, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END, 0) AS n_employee_contribution,
    coalesce(CASE WHEN regexp_matches(trim(agency_automatic, ' ' || chr(9) || chr(10) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
    THEN CAST(round(TRY_CAST(trim(agency_automatic, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END, 0) AS n_agency_automatic,
    coalesce(CASE WHEN regexp_matches(trim(matching_dollar_contribution, ' ' || chr(9) || chr(10) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
    THEN CAST(round(TRY_CAST(trim(matching_dollar_contribution, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END, 0) AS n_matching_dollar_contribution,
    coalesce(CASE WHEN regexp_matches(trim(row_total, ' ' || chr(9) || chr(10) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
    THEN CAST(round(TRY_CAST(trim(row_total, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END, 0) AS n_row_total,
    row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn,
    lag(plan_year) OVER (PARTITION BY request_id ORDER BY seq) AS prev_year,
    count(*) OVER (PARTITION BY request_id) AS report_rows
  FROM plan_year_extract
),
s AS (
  SELECT *, 1 + sum(CASE WHEN rn > 2 AND prev_year IS DISTINCT FROM plan_year THEN 1 ELSE 0 END)
           OVER (PARTITION BY request_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
  FROM n
),
g AS (
  SELECT request_id, segment, arg_max_null(plan_year, rn) AS plan_year, min(seq) AS first_seq,
         max(seq) AS last_seq, max(rn) AS last_rn, max(report_rows) AS report_rows,
         CAST(sum(n_employee_contribution) AS DECIMAL(18,2)) AS employee_contribution,
         CAST(sum(n_agency_automatic) AS DECIMAL(18,2)) AS agency_automatic,
         CAST(sum(n_matching_dollar_contribution) AS DECIMAL(18,2)) AS matching_dollar_contribution,
         CAST(sum(n_row_total) AS DECIMAL(18,2)) AS row_total
  FROM s GROUP BY request_id, segment
),
lines AS (
  SELECT request_id, rn AS k1, 0 AS k2, 'detail' AS line_type, seq,
         CASE WHEN rn = 1 OR prev_year IS DISTINCT FROM plan_year THEN coalesce(CAST(plan_year AS VARCHAR), '') ELSE '' END AS year_text,
         coalesce(activity, '') AS activity,
         coalesce(employee_contribution, '') AS employee_contribution,
         coalesce(agency_automatic, '') AS agency_automatic,
         coalesce(matching_dollar_contribution, '') AS matching_dollar_contribution,
         coalesce(row_total, '') AS row_total
  FROM s
  UNION ALL
  SELECT request_id, last_rn, 1, 'subtotal', NULL, coalesce(CAST(plan_year AS VARCHAR), ''), '****',
         CAST(employee_contribution AS VARCHAR),
         CAST(agency_automatic AS VARCHAR),
         CAST(matching_dollar_contribution AS VARCHAR),
         CAST(row_total AS VARCHAR)
  FROM g WHERE report_rows >= 2
)
SELECT request_id AS "REQUEST_ID",
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY k1, k2) AS INTEGER) AS "LINE_NO",
       line_type AS "LINE_TYPE", seq AS "SEQ", year_text AS "YEAR_TEXT", activity AS "ACTIVITY",
       employee_contribution AS "EMPLOYEE_CONTRIBUTION",
       agency_automatic AS "AGENCY_AUTOMATIC",
       matching_dollar_contribution AS "MATCHING_DOLLAR_CONTRIBUTION",
       row_total AS "ROW_TOTAL"
FROM lines
