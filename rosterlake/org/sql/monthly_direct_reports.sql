SELECT boss.employee_id, boss.report_month, count(report.employee_id) AS no_direct_reports,
       no_direct_reports > 0 OR coalesce(regexp_matches(boss.job_level, '^[ME]'), false) AS manager_status
FROM job_state_by_month boss
LEFT JOIN job_state_by_month report
    ON report.manager_id = boss.employee_id AND report.report_month = boss.report_month
   AND report.employee_id <> boss.employee_id
GROUP BY boss.employee_id, boss.report_month, boss.job_level
