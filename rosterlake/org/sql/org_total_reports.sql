SELECT reached_id AS employee_id, count(*) FILTER (steps = 1) AS direct_reports,
       count(*) FILTER (steps > 1) AS indirect_reports, count(*) - 1 AS total_reports,
       max(steps) AS layers_below
FROM upward_steps
GROUP BY reached_id
