-- Date, activity and flag labels of the statement's detail and subtotal lines.
WITH s AS ({statement_lines}),
b AS (
  SELECT *, lag(POST_DATE) OVER w AS prev_date, lag(ACTIVITY) OVER w AS prev_act,
         row_number() OVER w AS body_no
  FROM s WHERE LINE_TYPE IN ('detail', 'subtotal')
  WINDOW w AS (PARTITION BY REQUEST_ID ORDER BY LINE_NO)
),
g AS (
  SELECT *, LINE_TYPE = 'detail' AND (body_no = 1 OR prev_date IS DISTINCT FROM POST_DATE
                                      OR prev_act IS DISTINCT FROM ACTIVITY) AS is_start
  FROM b
)
SELECT REQUEST_ID AS "REQUEST_ID", LINE_NO AS "LINE_NO",
       CASE WHEN is_start THEN strftime(POST_DATE, '%Y-%m-%d') ELSE '' END AS "POST_DATE_TEXT",
       CASE WHEN is_start THEN ACTIVITY ELSE '' END AS "ACTIVITY_TEXT",
       CASE WHEN is_start THEN AE ELSE '' END AS "AE_TEXT",
       CASE WHEN is_start THEN RV ELSE '' END AS "RV_TEXT"
FROM g
