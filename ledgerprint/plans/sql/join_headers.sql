-- Header records of each accepted request's participant.
WITH accepted AS (
  SELECT q.request_id, q.part_ssn, q.post_date_start, q.post_date_end
  FROM report_requests q JOIN report_routes r ON q.report_code = r.report_code
  WHERE q.part_ssn IS NOT NULL AND q.post_date_start IS NOT NULL AND q.post_date_end IS NOT NULL
)
SELECT a.request_id AS "REQUEST_ID", p.ssn AS "SSN", p.part_ssn AS "PART_SSN", p.tsp_report_number AS "TSP_REPORT_NUMBER", p.payroll_office_number AS "PAYROLL_OFFICE_NUMBER", p.requestor AS "REQUESTOR", p.participant_name AS "PARTICIPANT_NAME", p.dob AS "DOB", p.plan AS "PLAN", p.department_code AS "DEPARTMENT_CODE", p.personal_office_indicator AS "PERSONAL_OFFICE_INDICATOR", p.employment_code AS "EMPLOYMENT_CODE", p.employment_code_effective_date AS "EMPLOYMENT_CODE_EFFECTIVE_DATE", p.service_computation_date AS "SERVICE_COMPUTATION_DATE", p.input_start_date AS "INPUT_START_DATE", p.input_end_date AS "INPUT_END_DATE", p.auto_enrollment_code AS "AUTO_ENROLLMENT_CODE", p.record_source AS "RECORD_SOURCE", p.updated_at AS "UPDATED_AT"
FROM accepted a JOIN participants p ON p.ssn = a.part_ssn
