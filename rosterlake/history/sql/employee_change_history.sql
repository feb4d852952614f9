WITH starts AS (
    SELECT *,
           [department, sub_department, job_title, job_level, manager_id, salary::VARCHAR, employment_status]
               AS tracked
    FROM corrected_exports
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY employee_id ORDER BY report_date)
)
SELECT employee_id, report_date AS valid_from, lead(report_date) OVER history AS valid_to,
       row_number() OVER history AS version_no, valid_to IS NULL AS is_current,
       department, sub_department, job_title, job_level, manager_id, salary, employment_status
FROM starts
WINDOW history AS (PARTITION BY employee_id ORDER BY report_date)
