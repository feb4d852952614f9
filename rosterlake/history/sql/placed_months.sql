-- Full-time employee months in the department of the time.
SELECT m.* REPLACE (j.department AS department)
FROM employee_months m JOIN job_state_by_month j USING (employee_id, report_month)
WHERE employment_type = 'Full Time'
