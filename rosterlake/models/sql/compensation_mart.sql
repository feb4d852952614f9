-- Of two middle ratios, the median is the lower.
WITH cells AS (
    SELECT report_month, employment_status,
           [department, sub_department, job_level, level_group, gender, race_ethnicity, latest_perf_rating]
               AS segment,
           count(*) AS people, avg(salary) AS avg_salary, avg(compa_ratio) AS avg_compa_ratio,
           avg((salary - comp_band_min) / nullif(comp_band_max - comp_band_min, 0)) AS avg_band_position,
           count(*) FILTER (band_position_label = 'Below Band') AS below,
           count(*) FILTER (band_position_label = 'Above Band') AS above,
           quantile_disc(compa_ratio, 0.5) AS median_compa_ratio
    FROM full_time_roster GROUP BY ALL
), company AS (
    SELECT report_month, avg(compa_ratio) AS orgwide_avg_compa_ratio, avg(salary) AS orgwide_avg_salary
    FROM full_time_roster WHERE is_active GROUP BY ALL
), departments AS (
    SELECT report_month, department, avg(compa_ratio) AS dept_avg_compa_ratio
    FROM full_time_roster WHERE is_active GROUP BY ALL
)
SELECT m.*, g.department, sub_department, job_level, level_group, gender, race_ethnicity, employment_status,
       latest_perf_rating, coalesce(people, 0) AS employee_count, avg_salary, avg_compa_ratio,
       avg_band_position, coalesce(below, 0) AS count_below_band, coalesce(above, 0) AS count_above_band,
       median_compa_ratio, orgwide_avg_compa_ratio, orgwide_avg_salary, dept_avg_compa_ratio
FROM compensation_grid g
JOIN report_months m USING (report_month)
LEFT JOIN company USING (report_month)
LEFT JOIN departments d ON d.report_month = g.report_month AND d.department IS NOT DISTINCT FROM g.department
LEFT JOIN cells c ON c.report_month = g.report_month AND segment IS NOT DISTINCT FROM
    [g.department, sub_department, job_level, level_group, gender, race_ethnicity, latest_perf_rating]
