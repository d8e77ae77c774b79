-- Month-day/year texts of ledger dates.
SELECT entry_id AS "ENTRY_ID", post_date AS "POST_DATE", pay_date AS "PAY_DATE",
       strftime(post_date, '%m%d/%Y') AS "FORMATTED_POST_DATE",
       strftime(pay_date, '%m%d/%Y') AS "FORMATTED_PAY_DATE"
FROM ledger_entries
