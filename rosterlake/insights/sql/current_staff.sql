-- Full-time people who are active in the last month.
SELECT * FROM full_time_roster WHERE is_active AND report_month = DATE '2026-03-01'
