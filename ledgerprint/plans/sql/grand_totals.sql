-- Rounded ledger sums per participant key.
SELECT part_ssn AS "PART_SSN",
       CAST(round(sum(coalesce(employee, 0)), 2) AS DECIMAL(18,2)) AS "EMPLOYEE_SUM", CAST(round(sum(coalesce(automatic, 0)), 2) AS DECIMAL(18,2)) AS "AUTOMATIC_SUM",
       CAST(round(sum(coalesce(matching, 0)), 2) AS DECIMAL(18,2)) AS "MATCHING_SUM", CAST(round(sum(coalesce(row_total, 0)), 2) AS DECIMAL(18,2)) AS "ROW_TOTAL_SUM"
FROM ledger_entries
GROUP BY part_ssn
