WITH members AS (
    SELECT employee_id, department, level_group, compa_ratio, compa_ratio::DECIMAL(30, 2) AS ratio,
           [department, level_group] AS cohort
    FROM current_staff WHERE compa_ratio IS NOT NULL
), cohorts AS (
    SELECT cohort, count(*) AS cohort_size, list_sort(list(ratio)) AS ratios,
           ratios[ceil(cohort_size / 4)::INT] AS low, ratios[ceil(3 * cohort_size / 4)::INT] AS high
    FROM members GROUP BY cohort
)
SELECT employee_id, department, level_group, compa_ratio, cohort_size,
       low::DOUBLE AS lower_quartile, high::DOUBLE AS upper_quartile,
       CASE WHEN 2 * (low - ratio) > 3 * (high - low) THEN 'low'
            WHEN 2 * (ratio - high) > 3 * (high - low) THEN 'high' ELSE 'within' END AS direction
FROM members m JOIN cohorts c ON c.cohort IS NOT DISTINCT FROM m.cohort
