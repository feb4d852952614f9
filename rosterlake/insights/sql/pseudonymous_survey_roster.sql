SELECT 'USR-' || sha256(employee_id)[:12] AS respondent_key, department, sub_department, team, job_level,
       CASE WHEN served > 60 THEN '5+ Years'
            WHEN served > 36 THEN '3-5 Years'
            WHEN served > 24 THEN '2-3 Years'
            WHEN served > 12 THEN '1-2 Years'
            WHEN served > 6 THEN '6-12 Months'
            WHEN served <= 6 THEN '0-6 Months'
       END AS tenure_bucket,
       manager_status AS is_a_manager, critical_talent AS is_top_performer
FROM (SELECT *, date_diff('month', hire_date, coalesce(termination_date, report_date)) AS served
      FROM latest_employee_snapshot)
