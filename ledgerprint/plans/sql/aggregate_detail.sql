-- Ledger sums per stored key tuple, NULL text keys shown as ' ' afterwards.
SELECT coalesce(part_ssn, ' ') AS "PART_SSN", post_date AS "POST_DATE",
       coalesce(activity, ' ') AS "ACTIVITY", coalesce(fund, ' ') AS "FUND",
       coalesce(ae, ' ') AS "AE", coalesce(rv, ' ') AS "RV",
       coalesce(CAST(round(sum(employee), 2) AS DECIMAL(18,2)), 0) AS "EMPLOYEE", coalesce(CAST(round(sum(automatic), 2) AS DECIMAL(18,2)), 0) AS "AUTOMATIC",
       coalesce(CAST(round(sum(matching), 2) AS DECIMAL(18,2)), 0) AS "MATCHING", coalesce(CAST(round(sum(row_total), 2) AS DECIMAL(18,2)), 0) AS "ROW_TOTAL"
FROM ledger_entries
GROUP BY part_ssn, post_date, activity, fund, ae, rv
