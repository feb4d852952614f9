SELECT DISTINCT ON (m.employee_id, report_month)
       m.employee_id, report_month, day AS effective_date,
       coalesce(new_department, s.department) AS department,
       coalesce(new_sub_department, s.sub_department) AS sub_department,
       coalesce(new_job_level, s.job_level) AS job_level, coalesce(new_job_title, s.job_title) AS job_title,
       coalesce(new_manager_id, s.manager_id) AS manager_id
FROM employee_months m
JOIN latest_employee_snapshot s USING (employee_id)
LEFT JOIN (SELECT *, read_date(effective_date) AS day FROM raw_job_history) j
    ON j.employee_id = m.employee_id AND day <= least(last_day(report_month), termination_date)
ORDER BY day DESC, loaded_at DESC, new_department DESC NULLS LAST, new_sub_department DESC NULLS LAST,
         new_job_level DESC NULLS LAST, new_job_title DESC NULLS LAST, new_manager_id DESC NULLS LAST
