WITH cells AS (
    SELECT report_month, department, count(*) FILTER (NOT is_terminated_this_month) AS end_month_headcount,
           count(*) FILTER (is_attrition_eligible_term) AS total_terminations
    FROM (SELECT * FROM placed_months
          UNION ALL BY NAME
          SELECT report_month, department FROM report_months, (SELECT DISTINCT department FROM placed_months))
    GROUP BY ALL
)
SELECT c.*,
       sum(c.total_terminations) OVER twelve / nullif(avg(c.end_month_headcount) OVER twelve, 0)
           AS ttm_attrition_rate,
       dept_ttm_overall_attrition_rate AS static_ttm_attrition_rate
FROM cells c
LEFT JOIN attrition_department_trend d
    ON d.report_month = c.report_month AND d.department IS NOT DISTINCT FROM c.department
WINDOW twelve AS (PARTITION BY c.department ORDER BY c.report_month ROWS 11 PRECEDING)
