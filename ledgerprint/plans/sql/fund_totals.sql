-- Rounded ledger sums per participant and fund.
SELECT part_ssn AS "PART_SSN", coalesce(fund, ' ') AS "FUND_SUM",
       CAST(round(sum(coalesce(employee, 0)), 2) AS DECIMAL(18,2)) AS "EMPLOYEE_FUND_SUM", CAST(round(sum(coalesce(automatic, 0)), 2) AS DECIMAL(18,2)) AS "AUTOMATIC_FUND_SUM",
       CAST(round(sum(coalesce(matching, 0)), 2) AS DECIMAL(18,2)) AS "MATCHING_FUND_SUM", CAST(round(sum(coalesce(row_total, 0)), 2) AS DECIMAL(18,2)) AS "ROW_FUND_TOTAL_SUM"
FROM ledger_entries
GROUP BY part_ssn, coalesce(fund, ' ')
