WITH employed AS (
    SELECT *, coalesce(termination_date <= last_day(report_month), false) AS leaves,
           list_contains(['Reduction in Force', 'End of Contract', 'Entity Change', 'Acquisition/Merger',
                          'End of Internship', 'International Transfer', 'Relocation', 'Converting to FT'],
                         coalesce(termination_reason, '')) AS structural
    FROM latest_employee_snapshot
    JOIN report_months
        ON hire_date <= last_day(report_month) AND report_month <= coalesce(termination_date, report_month)
)
SELECT employee_id, report_month, department, employment_type,
       if(leaves, 'Terminated', 'Active') AS employment_status,
       date_diff('month', hire_date, report_month) AS tenure_months,
       CASE termination_voluntary WHEN true THEN 'Voluntary' WHEN false THEN 'Involuntary' END
           AS termination_type,
       leaves AS is_terminated_this_month, structural AS is_excluded_termination,
       leaves AND NOT structural AS is_attrition_eligible_term,
       leaves AND termination_reason = 'Reduction in Force' AS is_rif_termination
FROM employed
