WITH amounts(metric, report_month, department, amount) AS (
    SELECT 'headcount', report_month, department, headcount FROM workforce_mart
    UNION ALL SELECT 'hires', report_month, department, hires FROM workforce_mart
    UNION ALL SELECT 'terminations', report_month, department, terminations FROM workforce_mart
    UNION ALL SELECT 'voluntary_terminations', report_month, department, voluntary_terminations
        FROM attrition_mart
    UNION ALL SELECT 'count_below_band', report_month, department, count_below_band FROM compensation_mart
    UNION ALL SELECT 'total_offers_extended', report_month, department, total_offers_extended
        FROM recruiting_mart
), monthly AS (
    SELECT metric, report_month, department, sum(amount)::BIGINT AS metric_value FROM amounts GROUP BY ALL
), based AS (
    SELECT *, if(report_month >= '2022-01-01', avg(metric_value) OVER past, NULL) AS baseline_mean,
           if(report_month >= '2022-01-01', stddev_samp(metric_value) OVER past, NULL) AS baseline_stddev
    FROM monthly
    WINDOW past AS (PARTITION BY metric, department ORDER BY report_month
                    ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT *, (metric_value - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
       coalesce(round(abs(metric_value - baseline_mean) - 3 * baseline_stddev, 9) > 0, false) AS is_anomaly
FROM based
