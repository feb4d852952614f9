WITH active AS (
    SELECT * FROM latest_employee_snapshot WHERE employment_status = 'Active'
)
SELECT boss.employee_id, boss.no_direct_reports AS kept_direct_reports,
       count(*) FILTER (steps = 1) AS direct_reports,
       boss.no_indirect_reports AS kept_indirect_reports, count(*) FILTER (steps > 1) AS indirect_reports
FROM upward_steps
JOIN active report USING (employee_id)
JOIN active boss ON boss.employee_id = reached_id
GROUP BY boss.employee_id, kept_direct_reports, kept_indirect_reports
HAVING kept_direct_reports IS DISTINCT FROM direct_reports
    OR kept_indirect_reports IS DISTINCT FROM indirect_reports
