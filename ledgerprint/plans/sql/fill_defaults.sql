-- Ledger rows with NULL text as ' ' and NULL amounts as 0.
SELECT entry_id AS "ENTRY_ID", coalesce(part_ssn, ' ') AS "PART_SSN", post_date AS "POST_DATE",
       pay_date AS "PAY_DATE", coalesce(activity, ' ') AS "ACTIVITY", coalesce(fund, ' ') AS "FUND",
       coalesce(ae, ' ') AS "AE", coalesce(rv, ' ') AS "RV",
       coalesce(employee, 0) AS "EMPLOYEE", coalesce(automatic, 0) AS "AUTOMATIC",
       coalesce(matching, 0) AS "MATCHING", coalesce(row_total, 0) AS "ROW_TOTAL", loaded_at AS "LOADED_AT"
FROM ledger_entries
