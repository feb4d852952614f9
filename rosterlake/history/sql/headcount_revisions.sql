-- Each employee's last snapshot by a month's end, among the rows loaded by ten days later and among all.
WITH states AS (
    SELECT DISTINCT ON (is_first, report_month, employee_id) is_first, report_month, department, employment_status
    FROM report_months
    JOIN loaded_snapshots ON report_date <= last_day(report_month)
    JOIN (VALUES (true), (false)) viewpoints(is_first) ON NOT is_first OR loaded_at::DATE <= last_day(report_month) + 10
    WHERE employee_id IS NOT NULL
    ORDER BY report_date DESC, loaded_at DESC
)
SELECT report_month, department, count(*) FILTER (is_first) AS first_reported,
       count(*) FILTER (NOT is_first) AS known_now, known_now - first_reported AS revision
FROM states
WHERE employment_status = 'Active'
GROUP BY report_month, department
