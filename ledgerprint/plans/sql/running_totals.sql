-- Plan-year running sums restarting after each subtotal.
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
)
SELECT request_id AS "REQUEST_ID", seq AS "SEQ", CAST(segment AS INTEGER) AS "SEGMENT",
  CAST(sum(n_employee_contribution) OVER (PARTITION BY request_id, segment ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS "RUN_EMPLOYEE_CONTRIBUTION",
  CAST(sum(n_agency_automatic) OVER (PARTITION BY request_id, segment ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS "RUN_AGENCY_AUTOMATIC",
  CAST(sum(n_matching_dollar_contribution) OVER (PARTITION BY request_id, segment ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS "RUN_MATCHING_DOLLAR_CONTRIBUTION",
  CAST(sum(n_row_total) OVER (PARTITION BY request_id, segment ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS "RUN_ROW_TOTAL"
FROM s
