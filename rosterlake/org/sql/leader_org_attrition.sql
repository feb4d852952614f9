SELECT reached_id AS leader_id,
       count(*) FILTER (employment_status = 'Active' AND report_month = DATE '2026-03-01') AS headcount,
       count(*) FILTER (employment_status = 'Active') / 12 AS ttm_avg_headcount,
       count(*) FILTER (is_attrition_eligible_term) AS ttm_terminations,
       count(*) FILTER (is_attrition_eligible_term AND termination_type = 'Voluntary')
           AS ttm_voluntary_terminations,
       ttm_terminations / nullif(ttm_avg_headcount, 0) AS ttm_attrition_rate
FROM upward_steps
LEFT JOIN (SELECT * FROM employee_months
           WHERE employment_type = 'Full Time' AND report_month >= DATE '2025-04-01')
    USING (employee_id)
WHERE steps > 0
GROUP BY reached_id
