WITH pay AS (
    SELECT DISTINCT ON (m.employee_id, report_month)
           m.employee_id, report_month, report_date AS snapshot_date, salary, compa_ratio
    FROM employee_months m
    LEFT JOIN priced_snapshots s ON s.employee_id = m.employee_id AND report_date <= last_day(report_month)
    ORDER BY report_date DESC, loaded_at DESC
), usable AS (
    SELECT *, try_cast(cycle_name[:4] AS INT) * 12 + if(cycle_name LIKE '%Mid%', 6, 12) AS end_month
    FROM loaded_ratings
    WHERE overall_rating_numeric IS NOT NULL
        AND cycle_name SIMILAR TO '[0-9]{4} (Mid-Year|Year-End) Review Cycle'
)
SELECT DISTINCT ON (pay.employee_id, report_month) pay.*, cycle_name AS review_cycle,
       overall_rating_numeric AS rating
FROM pay
LEFT JOIN usable u
    ON u.employee_id = pay.employee_id AND end_month <= year(report_month) * 12 + month(report_month)
ORDER BY end_month DESC, loaded_at DESC, overall_rating_numeric DESC
