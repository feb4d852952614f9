WITH largest AS (
    SELECT report_month AS layoff_month FROM employee_months WHERE is_rif_termination
    GROUP BY ALL ORDER BY count(*) DESC, report_month LIMIT 1
), near AS (
    SELECT *, date_diff('month', layoff_month, ees_submission_date) AS distance
    FROM stage_engagement, largest
    WHERE abs(distance) BETWEEN 1 AND 6
      AND department IS NOT NULL AND ees_theme_name IS NOT NULL AND response_likert IS NOT NULL
)
SELECT department, ees_theme_name AS theme, layoff_month,
       (SELECT count(*) FROM employee_months m
        WHERE is_rif_termination AND report_month = layoff_month AND m.department = near.department)
            AS laid_off,
       count(*) FILTER (distance < 0) AS before_count, count(*) FILTER (distance > 0) AS after_count,
       avg(response_likert) FILTER (distance < 0) AS before_avg,
       avg(response_likert) FILTER (distance > 0) AS after_avg, after_avg - before_avg AS score_shift
FROM near
GROUP BY department, ees_theme_name, layoff_month
