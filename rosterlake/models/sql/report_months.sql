-- The reporting months with their quarter and dashboard flags.
SELECT generate_series::DATE AS report_month, quarter_of(report_month) AS report_quarter,
       month(report_month) % 3 = 0 AS flag_end_of_quarter,
       report_month = DATE '2026-03-01' AS flag_latest_report
FROM generate_series(DATE '2021-01-01', DATE '2026-03-01', INTERVAL 1 MONTH)
