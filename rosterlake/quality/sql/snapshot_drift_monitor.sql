WITH exports AS (
    SELECT report_date, count(*) AS people, lag(report_date) OVER (ORDER BY report_date) AS prior_date,
           lag(count(*)) OVER (ORDER BY report_date) AS prior_people
    FROM corrected_exports GROUP BY report_date
), sides AS (
    SELECT e.*, employee_id, department, employment_status, s.report_date = e.report_date AS is_now
    FROM exports e JOIN corrected_exports s ON s.report_date IN (e.report_date, prior_date)
    WHERE prior_date IS NOT NULL
), moves AS (
    SELECT report_date, count(*) FILTER (only_now) AS appeared, count(*) FILTER (only_active_then) AS vanished
    FROM (SELECT report_date, bool_and(is_now) AS only_now,
                 bool_and(NOT is_now AND employment_status IS NOT DISTINCT FROM 'Active') AS only_active_then
          FROM sides GROUP BY report_date, employee_id)
    GROUP BY ALL
), shifts AS (
    SELECT report_date, sum(abs(difference)) / 2 AS department_shift
    FROM (SELECT report_date, count_if(is_now) / people - count_if(NOT is_now) / prior_people AS difference
          FROM sides GROUP BY report_date, department, people, prior_people)
    GROUP BY ALL
)
SELECT report_date, people, (people - prior_people) / prior_people AS size_change, appeared, vanished,
       department_shift
FROM exports LEFT JOIN moves USING (report_date) LEFT JOIN shifts USING (report_date)
