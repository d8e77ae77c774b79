-- Ledger rows posted from 2020-01-01 through 2021-12-31.
SELECT entry_id AS "ENTRY_ID", part_ssn AS "PART_SSN", post_date AS "POST_DATE", pay_date AS "PAY_DATE", activity AS "ACTIVITY", fund AS "FUND", ae AS "AE", rv AS "RV", employee AS "EMPLOYEE", automatic AS "AUTOMATIC", matching AS "MATCHING", row_total AS "ROW_TOTAL", loaded_at AS "LOADED_AT" FROM ledger_entries
WHERE post_date BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'
