WITH ranked AS (
    SELECT *,
           list_position(string_split('P1 P2 P3 P4 P5 P6 M1 M2 M3 M4 E1 E2 E3 E4 E5 E6', ' '), job_level)
               AS step
    FROM corrected_exports
), compared AS (
    SELECT n.employee_id, n.report_date,
           unnest(CASE WHEN o.employee_id IS NULL THEN ['Hire'] ELSE [
               CASE WHEN [o.department, o.sub_department] IS DISTINCT FROM [n.department, n.sub_department]
                    THEN 'Transfer' END,
               CASE WHEN o.manager_id IS DISTINCT FROM n.manager_id THEN 'Manager Change' END,
               CASE WHEN n.step > o.step THEN 'Promotion' WHEN n.step < o.step THEN 'Demotion' END
           ] END) AS change_type,
           o.department AS old_department, n.department AS new_department,
           o.sub_department AS old_sub_department, n.sub_department AS new_sub_department,
           o.job_level AS old_job_level, n.job_level AS new_job_level,
           o.job_title AS old_job_title, n.job_title AS new_job_title,
           o.manager_id AS old_manager_id, n.manager_id AS new_manager_id
    FROM ranked n
    ASOF LEFT JOIN ranked o ON o.employee_id = n.employee_id AND o.report_date < n.report_date
)
SELECT * FROM compared WHERE change_type IS NOT NULL
