WITH matched AS (
    SELECT r.request_id, l.post_date >= r.post_date_start AS in_period, year(l.post_date)::INT AS plan_year,
           coalesce(l.activity, ' ') AS activity, coalesce(l.fund, ' ') AS fund,
           coalesce(l.employee, 0) AS employee, coalesce(l.automatic, 0) AS automatic,
           coalesce(l.matching, 0) AS matching, coalesce(l.row_total, 0) AS row_total
    FROM report_requests r
    JOIN report_routes USING (report_code)
    JOIN ledger_entries l ON l.part_ssn = r.part_ssn AND l.post_date <= r.post_date_end
    WHERE r.post_date_start IS NOT NULL
), extracts AS (
    SELECT request_id, 'plan_year' AS extract, plan_year, activity, NULL AS fund,
           sum(employee) AS employee, sum(automatic) AS automatic, sum(matching) AS matching, sum(row_total) AS row_total
    FROM matched WHERE in_period GROUP BY request_id, plan_year, activity
    UNION ALL
    SELECT request_id, 'balance', NULL, NULL, fund, sum(employee), sum(automatic), sum(matching), sum(row_total)
    FROM matched GROUP BY request_id, fund
)
SELECT request_id, extract,
       row_number() OVER (PARTITION BY request_id, extract ORDER BY plan_year, activity, fund)::INT AS seq,
       plan_year, activity, fund, employee::DECIMAL(18,2), automatic::DECIMAL(18,2), matching::DECIMAL(18,2),
       row_total::DECIMAL(18,2)
FROM extracts
