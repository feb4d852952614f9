-- The last loaded snapshot of each employee and report date.
SELECT DISTINCT ON (employee_id, report_date) *
FROM loaded_snapshots
WHERE employee_id IS NOT NULL AND report_date IS NOT NULL
ORDER BY loaded_at DESC
