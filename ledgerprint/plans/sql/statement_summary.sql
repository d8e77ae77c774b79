-- Line count and grand-total sums of each accepted request's statement.
SELECT "REQUEST_ID",
       CAST(count(*) AS INTEGER) AS "LINE_COUNT",
       CAST(sum(CASE WHEN "LINE_TYPE" = 'grand_total' THEN "EMPLOYEE" END) AS DECIMAL(18,2)) AS "EMPLOYEE_SUM",
       CAST(sum(CASE WHEN "LINE_TYPE" = 'grand_total' THEN "AUTOMATIC" END) AS DECIMAL(18,2)) AS "AUTOMATIC_SUM",
       CAST(sum(CASE WHEN "LINE_TYPE" = 'grand_total' THEN "MATCHING" END) AS DECIMAL(18,2)) AS "MATCHING_SUM",
       CAST(sum(CASE WHEN "LINE_TYPE" = 'grand_total' THEN "ROW_TOTAL" END) AS DECIMAL(18,2)) AS "ROW_TOTAL_SUM"
FROM ({statement_lines}) lines
GROUP BY "REQUEST_ID"
