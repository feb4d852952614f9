SELECT year(report_month) AS leaving_year, department, termination_reason, count(*) AS leavers,
       count(*) FILTER (top_performer_flag = 'Y') AS top_performers, avg(tenure_months) AS avg_tenure_months,
       leavers / sum(leavers) OVER (PARTITION BY leaving_year, department) AS share,
       sum(leavers) OVER (PARTITION BY leaving_year, termination_reason)
           / sum(leavers) OVER (PARTITION BY leaving_year) AS company_share
FROM full_time_roster
WHERE is_attrition_eligible_term
GROUP BY leaving_year, department, termination_reason
