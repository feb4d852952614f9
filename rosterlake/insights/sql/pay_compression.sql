WITH members AS (
    SELECT job_title, employee_zone, salary, tenure_months < 12 AS is_recent FROM current_staff WHERE salary > 0
), roles AS (
    SELECT job_title, employee_zone,
           count(*) FILTER (is_recent) AS recent_hires, median(salary) FILTER (is_recent) AS recent_median_salary,
           count(*) FILTER (NOT is_recent) AS longer_serving,
           median(salary) FILTER (NOT is_recent) AS longer_serving_median_salary
    FROM members GROUP BY ALL
), compared AS (
    SELECT roles.*, count(*) FILTER (salary < recent_median_salary) AS paid_below,
           sum(greatest(recent_median_salary - salary, 0)) AS cost_to_match
    FROM roles JOIN members USING (job_title, employee_zone)
    WHERE recent_hires > 0 AND NOT is_recent
    GROUP BY ALL
)
SELECT *, recent_median_salary / longer_serving_median_salary AS compression_ratio FROM compared
