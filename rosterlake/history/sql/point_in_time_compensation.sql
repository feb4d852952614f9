-- Of two middle ratios, the median is the lower.
WITH placed AS (
    SELECT *, struct_pack(department, sub_department, job_level, level_group, gender, race_ethnicity,
                          latest_perf_rating) AS segment
    FROM restated_roster
), cells AS (
    SELECT m.report_month, g.segment, employment_status, count(employee_id) AS employee_count,
           avg(salary) AS avg_salary, avg(compa_ratio) AS avg_compa_ratio,
           avg(band_position) AS avg_band_position, count(*) FILTER (compa_ratio < 0.9) AS count_below_band,
           count(*) FILTER (compa_ratio > 1.1) AS count_above_band,
           quantile_disc(compa_ratio, 0.5) AS median_compa_ratio
    FROM report_months m
    CROSS JOIN (SELECT DISTINCT segment FROM placed) g
    LEFT JOIN placed p ON p.report_month = m.report_month AND p.segment IS NOT DISTINCT FROM g.segment
        AND is_counted
    GROUP BY ALL
), active AS (
    SELECT * FROM restated_roster WHERE is_counted AND employment_status = 'Active'
)
SELECT m.*, segment.department, segment.sub_department, segment.job_level, segment.level_group,
       segment.gender, segment.race_ethnicity, employment_status, segment.latest_perf_rating,
       c.* EXCLUDE (report_month, segment, employment_status), orgwide_avg_compa_ratio, orgwide_avg_salary,
       dept_avg_compa_ratio
FROM cells c
JOIN report_months m USING (report_month)
LEFT JOIN (SELECT report_month, avg(compa_ratio) AS orgwide_avg_compa_ratio, avg(salary) AS orgwide_avg_salary
           FROM active GROUP BY ALL) USING (report_month)
LEFT JOIN (SELECT report_month, department, avg(compa_ratio) AS dept_avg_compa_ratio FROM active GROUP BY ALL) d
    ON d.report_month = c.report_month AND d.department IS NOT DISTINCT FROM segment.department
