WITH members AS (
    SELECT *, employment_status = 'Active' AS is_active, if(manager_status, no_direct_reports, NULL) AS span
    FROM restated_roster WHERE is_counted
), grid AS (
    SELECT report_month, segment.* FROM report_months,
        (SELECT DISTINCT department, sub_department, job_level, level_group, gender, race_ethnicity,
                         manager_status FROM restated_roster) segment
), cells AS (
    SELECT report_month, department, sub_department, job_level, level_group, gender, race_ethnicity,
           manager_status, count(*) FILTER (is_active) AS headcount,
           count(*) FILTER (tenure_months = 0) AS hires, count(*) FILTER (NOT is_active) AS terminations,
           avg(span) AS span, avg(tenure_months) AS tenure
    FROM (SELECT * FROM members UNION ALL BY NAME SELECT * FROM grid)
    GROUP BY ALL
), company AS (
    SELECT report_month, count(*) FILTER (is_active) AS orgwide_headcount,
           avg(span) AS orgwide_avg_span_of_control
    FROM members GROUP BY ALL
)
SELECT m.*, c.* EXCLUDE (report_month, span, tenure), hires - terminations AS net_change,
       headcount / nullif(orgwide_headcount, 0) AS pct_of_total_headcount,
       headcount / nullif(sum(headcount) OVER (PARTITION BY m.report_month, department), 0)
           AS gender_representation_rate,
       gender_representation_rate AS race_representation_rate,
       span AS avg_span_of_control, tenure AS avg_tenure_months, orgwide_headcount,
       orgwide_avg_span_of_control
FROM cells c
JOIN report_months m USING (report_month)
LEFT JOIN company USING (report_month)
