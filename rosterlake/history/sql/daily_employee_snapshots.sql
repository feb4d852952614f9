WITH days AS (
    SELECT DISTINCT ON (s.employee_id, calendar_date)
           s.employee_id, calendar_date AS snapshot_date,
           if(calendar_date = termination_date, 'Terminated', 'Active') AS employment_status,
           coalesce(new_department, s.department) AS department,
           coalesce(new_sub_department, s.sub_department) AS sub_department,
           coalesce(new_job_level, s.job_level) AS job_level, coalesce(new_job_title, s.job_title) AS job_title,
           coalesce(new_manager_id, s.manager_id) AS manager_id
    FROM latest_employee_snapshot s
    JOIN calendar_days ON calendar_date BETWEEN hire_date AND coalesce(termination_date, DATE 'infinity')
    LEFT JOIN (SELECT *, read_date(effective_date) AS day FROM raw_job_history) j
        ON j.employee_id = s.employee_id AND day <= calendar_date
    ORDER BY day DESC, loaded_at DESC, new_department DESC NULLS LAST, new_sub_department DESC NULLS LAST,
             new_job_level DESC NULLS LAST, new_job_title DESC NULLS LAST, new_manager_id DESC NULLS LAST
), described AS (
    SELECT *, [employment_status, department, sub_department, job_level, job_title, manager_id] AS state
    FROM days
), starts AS (
    SELECT employee_id, snapshot_date AS valid_from FROM described
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY employee_id ORDER BY snapshot_date)
), runs AS (
    SELECT employee_id, row_number() OVER history AS version_no, valid_from,
           lead(valid_from) OVER history AS valid_to
    FROM starts WINDOW history AS (PARTITION BY employee_id ORDER BY valid_from)
)
SELECT days.*, version_no, valid_from, valid_to
FROM days ASOF JOIN runs ON days.employee_id = runs.employee_id AND snapshot_date >= valid_from
