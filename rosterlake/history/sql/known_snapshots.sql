-- For each employee and day on which a row of theirs was loaded, the snapshots in force that evening.
WITH dated AS (
    FROM loaded_snapshots WHERE employee_id IS NOT NULL AND report_date IS NOT NULL
), load_days AS (
    SELECT employee_id, day, lead(day) OVER (PARTITION BY employee_id ORDER BY day) AS next_day
    FROM (SELECT DISTINCT employee_id, loaded_at::DATE AS day FROM dated)
)
SELECT DISTINCT ON (employee_id, day, report_date) employee_id, day, next_day, report_date,
       department, sub_department, job_title, job_level, manager_id, salary, employment_status
FROM load_days JOIN dated USING (employee_id)
WHERE loaded_at::DATE <= day
ORDER BY loaded_at DESC
