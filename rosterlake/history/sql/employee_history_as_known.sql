WITH starts AS (
    SELECT employee_id, day, next_day, report_date,
           struct_pack(department, sub_department, job_title, job_level, manager_id, salary, employment_status)
               AS tracked
    FROM known_snapshots
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY employee_id, day ORDER BY report_date)
), facts AS (
    SELECT *, report_date AS valid_from,
           lead(report_date) OVER (PARTITION BY employee_id, day ORDER BY report_date) AS valid_to
    FROM starts
), sightings AS (
    SELECT *, day IS DISTINCT FROM lag(next_day) OVER fact AS is_news
    FROM facts
    WINDOW fact AS (PARTITION BY employee_id, valid_from, valid_to, tracked ORDER BY day)
), runs AS (
    SELECT *, max(if(is_news, day, NULL)) OVER fact AS known_from
    FROM sightings
    WINDOW fact AS (PARTITION BY employee_id, valid_from, valid_to, tracked ORDER BY day)
)
SELECT DISTINCT ON (employee_id, valid_from, known_from)
       employee_id, valid_from, valid_to, known_from, next_day AS known_to, tracked.*
FROM runs
ORDER BY day DESC
