WITH transfers AS (
    SELECT n.report_month, o.department AS source, n.department AS target
    FROM placed_months n
    JOIN placed_months o ON o.employee_id = n.employee_id AND o.tenure_months = n.tenure_months - 1
    WHERE source IS DISTINCT FROM target
), entries(report_month, department, kind) AS (
    SELECT report_month, department, employment_status FROM placed_months
    UNION ALL SELECT (report_month + INTERVAL 1 MONTH)::DATE, department, 'opening' FROM placed_months
              WHERE employment_status = 'Active'
    UNION ALL SELECT report_month, department, 'hire' FROM placed_months WHERE tenure_months = 0
    UNION ALL SELECT report_month, target, 'in' FROM transfers
    UNION ALL SELECT report_month, source, 'out' FROM transfers
    UNION ALL SELECT report_month, department, NULL
              FROM report_months, (SELECT DISTINCT department FROM placed_months)
)
SELECT report_month, department, count(*) FILTER (kind = 'opening') AS opening,
       count(*) FILTER (kind = 'hire') AS hires, count(*) FILTER (kind = 'in') AS transfers_in,
       count(*) FILTER (kind = 'out') AS transfers_out, count(*) FILTER (kind = 'Terminated') AS terminations,
       count(*) FILTER (kind = 'Active') AS closing, (closing - opening) / nullif(opening, 0) AS growth_rate
FROM entries
WHERE report_month BETWEEN DATE '2021-02-01' AND DATE '2026-03-01'
GROUP BY report_month, department
