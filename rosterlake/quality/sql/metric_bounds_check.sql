WITH measured AS (
    SELECT * FROM (SELECT report_month, COLUMNS('^(ttm|r3m)_.*_rate') FROM report_months
                   LEFT JOIN attrition_mart USING (report_month))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('rate')))
    UNION ALL BY NAME
    SELECT report_month, 'compa_ratio' AS metric, compa_ratio AS value, employee_id IS NULL AS is_filler
    FROM report_months LEFT JOIN monthly_roster USING (report_month)
)
SELECT report_month, metric, count(value) AS checked_rows,
       count(*) FILTER (value IS NULL AND is_filler IS NOT TRUE AND EXISTS (FROM monthly_roster))
           AS null_rows,
       count(*) FILTER (value < if(metric = 'compa_ratio', 0.5, 0)) AS too_low,
       count(*) FILTER (value > if(metric = 'compa_ratio', 2, 1)) AS too_high, max(value) AS max_value,
       (metric LIKE 'ttm%' AND report_month < DATE '2021-12-01')
           OR (metric LIKE 'r3m%' AND report_month < DATE '2021-03-01') AS is_short_span
FROM measured
GROUP BY report_month, metric
