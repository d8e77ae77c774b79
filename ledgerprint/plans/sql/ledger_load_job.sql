SELECT entry_id, count(*) AS copies,
       CASE WHEN any_value(post_date) IS NULL THEN 'no_date'
            WHEN any_value(part_ssn) NOT IN (SELECT ssn FROM participants) THEN 'unknown_participant' END AS reason,
       any_value(coalesce(row_total, 0) - coalesce(employee, 0) - coalesce(automatic, 0) - coalesce(matching, 0))
           ::DECIMAL(18,2) AS total_gap
FROM ledger_entries
GROUP BY entry_id
