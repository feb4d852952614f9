WITH members AS (
    SELECT department, job_level, employee_zone, attribute, group_value, salary
    FROM current_staff UNPIVOT (group_value FOR attribute IN (gender, race_ethnicity))
    WHERE salary > 0 AND department IS NOT NULL AND job_level IS NOT NULL AND employee_zone IS NOT NULL
), groups AS (
    SELECT * EXCLUDE (salary), count(*) AS employees, avg(salary) AS avg_salary,
           median(salary) AS median_salary
    FROM members GROUP BY ALL
), compared AS (
    SELECT g.*, count(*) FILTER (m.group_value <> g.group_value) AS peer_employees,
           avg(salary) FILTER (m.group_value <> g.group_value) AS peer_avg_salary
    FROM groups g JOIN members m USING (department, job_level, employee_zone, attribute)
    GROUP BY ALL
)
SELECT *, avg_salary / peer_avg_salary AS pay_ratio FROM compared
