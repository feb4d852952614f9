WITH months AS (
    SELECT report_month, count(*) FILTER (NOT is_terminated_this_month) AS end_month_headcount,
           count(*) FILTER (is_attrition_eligible_term) AS total_terminations,
           count(*) FILTER (is_attrition_eligible_term AND termination_type = 'Voluntary')
               AS voluntary_terminations
    FROM employee_months WHERE employment_type = 'Full Time' GROUP BY ALL
)
SELECT *,
       (sum(total_terminations) OVER twelve)::BIGINT AS orgwide_ttm_total_terminations,
       (sum(voluntary_terminations) OVER twelve)::BIGINT AS orgwide_ttm_voluntary_terminations,
       avg(end_month_headcount) OVER twelve AS orgwide_ttm_avg_headcount,
       orgwide_ttm_total_terminations / nullif(orgwide_ttm_avg_headcount, 0)
           AS orgwide_ttm_overall_attrition_rate,
       orgwide_ttm_voluntary_terminations / nullif(orgwide_ttm_avg_headcount, 0)
           AS orgwide_ttm_voluntary_attrition_rate,
       (sum(total_terminations) OVER three)::BIGINT AS orgwide_r3m_total_terminations,
       (sum(voluntary_terminations) OVER three)::BIGINT AS orgwide_r3m_voluntary_terminations,
       avg(end_month_headcount) OVER three AS orgwide_r3m_avg_headcount,
       4 * orgwide_r3m_total_terminations / nullif(orgwide_r3m_avg_headcount, 0)
           AS orgwide_r3m_overall_attrition_rate_annualized,
       4 * orgwide_r3m_voluntary_terminations / nullif(orgwide_r3m_avg_headcount, 0)
           AS orgwide_r3m_voluntary_attrition_rate_annualized
FROM months
WINDOW twelve AS (ORDER BY report_month ROWS 11 PRECEDING), three AS (ORDER BY report_month ROWS 2 PRECEDING)
