-- Plan-year rows that end a run of equal years.
SELECT request_id AS "REQUEST_ID", seq AS "SEQ", plan_year AS "PLAN_YEAR",
       lead(plan_year) OVER w AS "NEXT_PLAN_YEAR",
       (row_number() OVER w = count(*) OVER (PARTITION BY request_id))
         OR (lead(plan_year) OVER w IS DISTINCT FROM plan_year) AS "GROUP_END"
FROM plan_year_extract
WINDOW w AS (PARTITION BY request_id ORDER BY seq)
