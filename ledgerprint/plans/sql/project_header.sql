-- Displayed header fields of every participant record.
SELECT coalesce(ssn, ' ') AS "SSN", coalesce(tsp_report_number, ' ') AS "TSP_REPORT_NUMBER",
       coalesce(payroll_office_number, ' ') AS "PAYROLL_OFFICE_NUMBER", coalesce(requestor, ' ') AS "REQUESTOR",
       coalesce(participant_name, ' ') AS "PARTICIPANT_NAME", coalesce(part_ssn, ' ') AS "PART_SSN",
       coalesce(strftime(dob, '%Y-%m-%d'), '') AS "DOB", coalesce(plan, ' ') AS "PLAN", coalesce(department_code, ' ') AS "DPT",
       coalesce(department_code, ' ') AS "AGY", coalesce(payroll_office_number, ' ') AS "PON",
       coalesce(personal_office_indicator, ' ') AS "POI",
       coalesce(employment_code, ' ') || ' ' || coalesce(strftime(employment_code_effective_date, '%Y-%m-%d'), '') AS "EC",
       coalesce(strftime(service_computation_date, '%Y-%m-%d'), '') AS "SCD",
       coalesce(strftime(input_start_date, '%Y-%m-%d'), '') || ' ' || coalesce(strftime(input_end_date, '%Y-%m-%d'), '') AS "PERIOD",
       coalesce(auto_enrollment_code, ' ') AS "AE"
FROM participants
