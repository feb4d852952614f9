-- The roster with the job, team, pay and rating of each row's own month.
SELECT r.employee_id, r.report_month, j.department, j.sub_department, j.job_level,
       level_group_of(j.job_level) AS level_group, r.gender, r.race_ethnicity, r.employment_status,
       r.employment_type IS NOT DISTINCT FROM 'Full Time' AS is_counted, r.tenure_months,
       d.no_direct_reports, d.manager_status, p.salary, p.compa_ratio,
       (p.salary - s.comp_band_min) / nullif(s.comp_band_max - s.comp_band_min, 0) AS band_position,
       CASE p.rating WHEN 5 THEN 'Significantly Exceeds Expectations' WHEN 4 THEN 'Exceeds Expectations'
                     WHEN 3 THEN 'Meets Expectations' WHEN 2 THEN 'Partially Meets Expectations'
                     WHEN 1 THEN 'Does Not Meet Expectations' END AS latest_perf_rating
FROM monthly_roster r
JOIN job_state_by_month j USING (employee_id, report_month)
JOIN monthly_direct_reports d USING (employee_id, report_month)
JOIN pay_and_rating_by_month p USING (employee_id, report_month)
LEFT JOIN (SELECT DISTINCT ON (employee_id, report_date) * FROM priced_snapshots ORDER BY loaded_at DESC) s
    ON s.employee_id = r.employee_id AND s.report_date = p.snapshot_date
