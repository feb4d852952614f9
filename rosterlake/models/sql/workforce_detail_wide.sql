SELECT r.* EXCLUDE (counts),
       count(*) FILTER (counts) OVER in_company AS orgwide_headcount,
       avg(compa_ratio) FILTER (counts) OVER in_company AS orgwide_avg_compa_ratio,
       count(*) FILTER (counts) OVER in_department AS dept_headcount,
       avg(compa_ratio) FILTER (counts) OVER in_department AS dept_avg_compa_ratio,
       orgwide_ttm_overall_attrition_rate, dept_ttm_overall_attrition_rate
FROM (SELECT *, is_active AND employment_type = 'Full Time' AS counts FROM roster_mart) r
LEFT JOIN attrition_company_trend USING (report_month)
LEFT JOIN attrition_department_trend d
    ON d.report_month = r.report_month AND d.department IS NOT DISTINCT FROM r.department
WINDOW in_company AS (PARTITION BY r.report_month),
    in_department AS (PARTITION BY r.report_month, r.department)
