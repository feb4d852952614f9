WITH months AS (
    SELECT report_month, department, count(*) FILTER (NOT is_terminated_this_month) AS end_month_headcount,
           count(*) FILTER (is_attrition_eligible_term) AS total_terminations
    FROM employee_months WHERE employment_type = 'Full Time' GROUP BY ALL
)
SELECT *,
       sum(total_terminations) OVER twelve / nullif(avg(end_month_headcount) OVER twelve, 0)
           AS dept_ttm_overall_attrition_rate,
       4 * sum(total_terminations) OVER three / nullif(avg(end_month_headcount) OVER three, 0)
           AS dept_r3m_overall_attrition_rate_annualized
FROM months
WINDOW twelve AS (PARTITION BY department ORDER BY report_month ROWS 11 PRECEDING),
       three AS (PARTITION BY department ORDER BY report_month ROWS 2 PRECEDING)
