WITH months AS (
    SELECT year(report_month) AS report_year, gender, race_ethnicity,
           EXISTS (FROM stage_job_history j
                   WHERE j.employee_id = r.employee_id AND change_type = 'Promotion'
                     AND month_of(effective_date) = report_month) AS is_promoted
    FROM full_time_roster r
), groups AS (
    SELECT report_year, attribute, group_value, count(*) AS employee_months,
           count(*) FILTER (is_promoted) AS promotions, 12 * avg(is_promoted::INT) AS promotion_rate
    FROM months UNPIVOT INCLUDE NULLS (group_value FOR attribute IN (gender, race_ethnicity))
    GROUP BY ALL
)
SELECT *, promotion_rate / nullif(company_rate, 0) AS parity
FROM groups
JOIN (SELECT report_year, 12 * avg(is_promoted::INT) AS company_rate FROM months GROUP BY ALL)
    USING (report_year)
