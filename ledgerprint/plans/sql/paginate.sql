-- Page numbers of every statement line, 25 lines to a page.
WITH s AS ({statement_lines})
SELECT REQUEST_ID AS "REQUEST_ID", LINE_NO AS "LINE_NO",
       CAST(floor((LINE_NO - 1) / 25) + 1 AS INTEGER) AS "PAGE",
       CAST(max(floor((LINE_NO - 1) / 25) + 1) OVER (PARTITION BY REQUEST_ID) AS INTEGER) AS "PAGE_COUNT",
       (LINE_NO - 1) % 25 = 0 AS "HEAD_REPEAT"
FROM s
