WITH events AS (
    SELECT employee_id, read_date(effective_date) AS day, change_type, new_department,
           min(loaded_at)::DATE AS first_loaded
    FROM raw_job_history GROUP BY ALL
)
SELECT month_of(day) AS effective_month, change_type, new_department AS department, count(*) AS event_count,
       count(*) FILTER (first_loaded - day > 30) AS backdated_count
FROM events
WHERE employee_id IS NOT NULL AND day IS NOT NULL AND change_type IS NOT NULL
GROUP BY ALL
