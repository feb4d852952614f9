WITH staff AS (
    SELECT * FROM employee_months WHERE employment_type = 'Full Time'
), amounts(report_month, check_name, in_mart, in_source) AS (
    SELECT report_month, 'attrition_headcount', end_month_headcount, false FROM attrition_mart
    UNION ALL SELECT report_month, 'attrition_terminations', total_terminations, false FROM attrition_mart
    UNION ALL SELECT report_month, 'workforce_headcount', headcount, false FROM workforce_mart
    UNION ALL SELECT report_month, 'compensation_employees', employee_count, false FROM compensation_mart
    UNION ALL SELECT report_month, 'recruiting_hires', total_hires, false FROM recruiting_mart
    UNION ALL SELECT report_month, 'recruiting_offers', total_offers_extended, false FROM recruiting_mart
    UNION ALL SELECT report_month, 'attrition_headcount', 0, NOT is_terminated_this_month FROM staff
    UNION ALL SELECT report_month, 'attrition_terminations', 0, is_attrition_eligible_term FROM staff
    UNION ALL SELECT report_month, 'workforce_headcount', 0, NOT is_terminated_this_month FROM staff
    UNION ALL SELECT report_month, 'compensation_employees', 0, true FROM staff
    UNION ALL SELECT report_month, 'recruiting_hires', 0, is_hire FROM candidate_org_attribution
    UNION ALL SELECT report_month, 'recruiting_offers', 0, is_offer_extended FROM candidate_org_attribution
), checks AS (
    SELECT report_month,
           unnest(['attrition_headcount', 'attrition_terminations', 'workforce_headcount',
                   'compensation_employees', 'recruiting_hires', 'recruiting_offers']) AS check_name
    FROM report_months
)
SELECT report_month, check_name, coalesce(sum(in_mart), 0)::BIGINT AS mart_total,
       count(*) FILTER (in_source) AS source_total, mart_total - source_total AS difference,
       difference = 0 AS is_balanced
FROM checks LEFT JOIN amounts USING (report_month, check_name)
GROUP BY report_month, check_name
