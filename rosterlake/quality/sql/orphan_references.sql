WITH pointers(check_name, target, value) AS (
    SELECT 'manager', 'employee', manager_id FROM latest_employee_snapshot
    UNION ALL SELECT 'requisition', 'requisition', requisition_id FROM latest_employee_snapshot
    UNION ALL SELECT 'job_title', 'title', job_title FROM latest_employee_snapshot
    UNION ALL SELECT 'reviewee', 'employee', reviewee_email FROM raw_performance
    UNION ALL SELECT 'job_event', 'employee', employee_id FROM raw_job_history
), targets(target, value) AS (
    SELECT 'employee', work_email FROM raw_employees
    UNION SELECT 'requisition', requisition_id FROM raw_offers_hires
    UNION SELECT 'title', title FROM raw_comp_bands
)
SELECT check_name, value AS missing_value, count(*) AS referring_rows
FROM pointers ANTI JOIN targets USING (target, value)
WHERE value IS NOT NULL
GROUP BY ALL
