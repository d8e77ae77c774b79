-- Printed fund label of every statement line.
WITH s AS ({statement_lines}),
b AS (
  SELECT *, lag(POST_DATE) OVER w AS prev_date, lag(ACTIVITY) OVER w AS prev_act,
         lag(LINE_NO) OVER w AS prev_no
  FROM s WINDOW w AS (PARTITION BY REQUEST_ID ORDER BY LINE_NO)
)
SELECT REQUEST_ID AS "REQUEST_ID", LINE_NO AS "LINE_NO",
       CASE LINE_TYPE WHEN 'subtotal' THEN '*****'
                      WHEN 'grand_total' THEN '******'
                      ELSE FUND END AS "FUND_TEXT"
FROM b
