-- Distinct participant records, text NULLs filled after de-duplication.
WITH d AS (SELECT DISTINCT * FROM participants)
SELECT coalesce(d.ssn, ' ') AS "SSN", coalesce(d.part_ssn, ' ') AS "PART_SSN", coalesce(d.tsp_report_number, ' ') AS "TSP_REPORT_NUMBER", coalesce(d.payroll_office_number, ' ') AS "PAYROLL_OFFICE_NUMBER", coalesce(d.requestor, ' ') AS "REQUESTOR", coalesce(d.participant_name, ' ') AS "PARTICIPANT_NAME", d.dob AS "DOB", coalesce(d.plan, ' ') AS "PLAN", coalesce(d.department_code, ' ') AS "DEPARTMENT_CODE", coalesce(d.personal_office_indicator, ' ') AS "PERSONAL_OFFICE_INDICATOR", coalesce(d.employment_code, ' ') AS "EMPLOYMENT_CODE", d.employment_code_effective_date AS "EMPLOYMENT_CODE_EFFECTIVE_DATE", d.service_computation_date AS "SERVICE_COMPUTATION_DATE", d.input_start_date AS "INPUT_START_DATE", d.input_end_date AS "INPUT_END_DATE", coalesce(d.auto_enrollment_code, ' ') AS "AUTO_ENROLLMENT_CODE", coalesce(d.record_source, ' ') AS "RECORD_SOURCE", d.updated_at AS "UPDATED_AT" FROM d
