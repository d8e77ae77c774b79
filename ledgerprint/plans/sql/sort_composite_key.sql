-- Detail and subtotal rows numbered per participant by the text date~activity~fund.
WITH u AS (
  SELECT coalesce(part_ssn, ' ') AS part_ssn, post_date, coalesce(activity, ' ') AS activity,
         coalesce(fund, ' ') AS fund, coalesce(ae, ' ') AS ae, coalesce(rv, ' ') AS rv,
         coalesce(CAST(round(sum(employee), 2) AS DECIMAL(18,2)), 0) AS employee, coalesce(CAST(round(sum(automatic), 2) AS DECIMAL(18,2)), 0) AS automatic,
         coalesce(CAST(round(sum(matching), 2) AS DECIMAL(18,2)), 0) AS matching, coalesce(CAST(round(sum(row_total), 2) AS DECIMAL(18,2)), 0) AS row_total
  FROM ledger_entries GROUP BY part_ssn, post_date, activity, fund, ae, rv
  UNION ALL
  SELECT part_ssn, post_date, coalesce(activity, ' '), 'ZZ', '.', '.',
         CAST(round(sum(coalesce(employee, 0)), 2) AS DECIMAL(18,2)), CAST(round(sum(coalesce(automatic, 0)), 2) AS DECIMAL(18,2)),
         CAST(round(sum(coalesce(matching, 0)), 2) AS DECIMAL(18,2)), CAST(round(sum(coalesce(row_total, 0)), 2) AS DECIMAL(18,2))
  FROM ledger_entries GROUP BY part_ssn, coalesce(activity, ' '), post_date
)
SELECT part_ssn AS "PART_SSN", post_date AS "POST_DATE", activity AS "ACTIVITY", fund AS "FUND", ae AS "AE", rv AS "RV", employee AS "EMPLOYEE", automatic AS "AUTOMATIC", matching AS "MATCHING", row_total AS "ROW_TOTAL",
       CAST(row_number() OVER (PARTITION BY part_ssn ORDER BY
            (coalesce(strftime(post_date, '%Y-%m-%d'), 'None') || '~' || activity || '~' || fund) COLLATE "C",
            ae COLLATE "C", rv COLLATE "C", employee, automatic, matching, row_total) AS INTEGER) AS "ROW_NO"
FROM u
