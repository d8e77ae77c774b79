-- Participant records with upper-case column names.
SELECT ssn AS "SSN", part_ssn AS "PART_SSN", tsp_report_number AS "TSP_REPORT_NUMBER", payroll_office_number AS "PAYROLL_OFFICE_NUMBER", requestor AS "REQUESTOR", participant_name AS "PARTICIPANT_NAME", dob AS "DOB", plan AS "PLAN", department_code AS "DEPARTMENT_CODE", personal_office_indicator AS "PERSONAL_OFFICE_INDICATOR", employment_code AS "EMPLOYMENT_CODE", employment_code_effective_date AS "EMPLOYMENT_CODE_EFFECTIVE_DATE", service_computation_date AS "SERVICE_COMPUTATION_DATE", input_start_date AS "INPUT_START_DATE", input_end_date AS "INPUT_END_DATE", auto_enrollment_code AS "AUTO_ENROLLMENT_CODE", record_source AS "RECORD_SOURCE", updated_at AS "UPDATED_AT" FROM participants
