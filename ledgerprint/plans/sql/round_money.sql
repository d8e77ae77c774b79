-- Plan-year amounts rounded to cents; unreadable ones NULL.
SELECT request_id AS "REQUEST_ID", seq AS "SEQ",
  CASE WHEN regexp_matches(trim(employee_contribution, ' ' || chr(9) || chr(10) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
    THEN CAST(round(TRY_CAST(trim(employee_contribution, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END AS "EMPLOYEE_CONTRIBUTION",
  CASE WHEN regexp_matches(trim(agency_automatic, ' ' || chr(9) || chr(10) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
    THEN CAST(round(TRY_CAST(trim(agency_automatic, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END AS "AGENCY_AUTOMATIC",
  CASE WHEN regexp_matches(trim(matching_dollar_contribution, ' ' || chr(9) || chr(10) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
    THEN CAST(round(TRY_CAST(trim(matching_dollar_contribution, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END AS "MATCHING_DOLLAR_CONTRIBUTION",
  CASE WHEN regexp_matches(trim(row_total, ' ' || chr(9) || chr(10) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
    THEN CAST(round(TRY_CAST(trim(row_total, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END AS "ROW_TOTAL"
FROM plan_year_extract
