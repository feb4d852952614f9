SELECT DISTINCT ON (employee_id) * EXCLUDE (loaded_at)
FROM loaded_snapshots
WHERE employee_id IS NOT NULL
ORDER BY report_date DESC NULLS LAST, loaded_at DESC
