SELECT grouping(department) = 1 AS is_total, department, count(*) AS employees,
       count(*) FILTER (employment_status = 'Active') AS active,
       count(*) FILTER (employment_status = 'Terminated') AS terminated,
       employees - active - terminated AS other_status,
       count(*) FILTER (employment_status = 'Terminated' AND termination_reason = 'Reduction in Force')
           AS laid_off,
       count(*) FILTER (manager_id NOT IN (SELECT employee_id FROM latest_employee_snapshot))
           AS unknown_manager
FROM latest_employee_snapshot
GROUP BY ROLLUP (department)
