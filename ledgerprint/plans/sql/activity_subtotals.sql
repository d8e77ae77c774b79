-- Rounded ledger sums per participant, activity and posting date.
SELECT part_ssn AS "PART_SSN", coalesce(activity, ' ') AS "ACTIVITY", post_date AS "POST_DATE",
       CAST(round(sum(coalesce(employee, 0)), 2) AS DECIMAL(18,2)) AS "EMPLOYEE", CAST(round(sum(coalesce(automatic, 0)), 2) AS DECIMAL(18,2)) AS "AUTOMATIC",
       CAST(round(sum(coalesce(matching, 0)), 2) AS DECIMAL(18,2)) AS "MATCHING", CAST(round(sum(coalesce(row_total, 0)), 2) AS DECIMAL(18,2)) AS "ROW_TOTAL"
FROM ledger_entries
GROUP BY part_ssn, coalesce(activity, ' '), post_date
