-- Staged HR snapshots that still know when they were loaded.
SELECT work_email AS employee_id, work_email, position_id, requisition_id,
       manager_email AS manager_id, manage_name AS manager_name,
       read_date(report_date) AS report_date, employment_status, full_name, first_name, last_name,
       read_date(hire_date) AS hire_date, read_date(termination_date) AS termination_date,
       work_country, work_city, work_state, pay_zone AS employee_zone, gender, race, department,
       sub_department, team, job_title, job_level, employment_type, salary, termination_reason,
       termination_regrettable, termination_voluntary, no_direct_reports, no_indirect_reports,
       manager_status, tenure_bucket, critical_talent, hire_origin, hire_recruiter, loaded_at
FROM raw_employees
