SELECT employee_id, report_month, quarter_of(report_month) AS report_quarter, full_name,
       work_email AS email, s.department, sub_department, team, s.job_title, job_level,
       level_group_of(job_level) AS level_group, s.employee_zone, manager_id, hire_date,
       termination_date, termination_type, termination_reason,
       termination_regrettable AS is_regrettable_termination, m.employment_status, tenure_months,
       CASE WHEN tenure_months <= 12 THEN '0-1 Years' WHEN tenure_months <= 24 THEN '1-2 Years'
            WHEN tenure_months <= 36 THEN '2-3 Years' WHEN tenure_months <= 48 THEN '3-4 Years'
            WHEN tenure_months <= 60 THEN '4-5 Years' ELSE '5+ Years' END AS tenure_bucket,
       if(tenure_months > 12, 'Tenured', 'New Hire') AS new_hire_flag, gender, race AS race_ethnicity,
       work_state AS location_state, work_country AS location_country,
       critical_talent AS is_critical_talent, s.employment_type, s.salary, comp_band_min, comp_band_mid,
       comp_band_max, compa_ratio, latest_perf_rating, latest_perf_rating_numeric,
       if(r.top_performer_flag = 'Y' OR critical_talent, 'Y', 'N') AS top_performer_flag,
       candidate_source, candidate_origin, candidate_recruiter, candidate_hiring_manager,
       no_direct_reports, manager_status,
       if(report_month = (SELECT max(report_month) FROM employee_months), 'X', NULL) AS flag_latest_report,
       is_terminated_this_month, is_excluded_termination, is_attrition_eligible_term, is_rif_termination
FROM employee_months m
JOIN latest_employee_snapshot s USING (employee_id)
JOIN employee_current_pay USING (employee_id)
LEFT JOIN employee_latest_rating r USING (employee_id)
LEFT JOIN employee_hire_source USING (employee_id)
