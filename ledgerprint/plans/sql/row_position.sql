-- Position, row count and first/last flags of each plan-year row.
SELECT request_id AS "REQUEST_ID", seq AS "SEQ",
       CAST(row_number() OVER w - 1 AS INTEGER) AS "POSITION",
       CAST(count(*) OVER (PARTITION BY request_id) AS INTEGER) AS "ROW_COUNT",
       row_number() OVER w = 1 AS "IS_FIRST",
       row_number() OVER w = count(*) OVER (PARTITION BY request_id) AS "IS_LAST"
FROM plan_year_extract
WINDOW w AS (PARTITION BY request_id ORDER BY seq)
