WITH marked AS (
    SELECT department, is_attrition_eligible_term AND termination_type = 'Voluntary' AS resigns,
           EXISTS (SELECT 1 FROM stage_job_history j
                   WHERE j.employee_id = m.employee_id AND old_manager_id <> new_manager_id
                     AND date_diff('month', effective_date, m.report_month) BETWEEN 1 AND 12) AS follows
    FROM employee_months m WHERE employment_type = 'Full Time'
), counted AS (
    SELECT department,
           count(*) FILTER (follows) AS months_after_change,
           count(*) FILTER (follows AND resigns) AS resignations_after_change,
           count(*) FILTER (NOT follows) AS other_months,
           count(*) FILTER (NOT follows AND resigns) AS other_resignations
    FROM marked GROUP BY department
)
SELECT *, 12 * resignations_after_change / nullif(months_after_change, 0) AS rate_after_change,
       12 * other_resignations / nullif(other_months, 0) AS other_rate,
       rate_after_change / nullif(other_rate, 0) AS rate_ratio
FROM counted
