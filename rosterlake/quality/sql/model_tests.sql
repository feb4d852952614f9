-- Columns are discovered from a model's rows, so this statement needs every model to have some.
WITH records(model_name, record) AS (
    SELECT 'calendar_days', to_json(m) FROM calendar_days m
    UNION ALL SELECT 'employee_tenure', to_json(m) FROM employee_tenure m
    UNION ALL SELECT 'employee_current_pay', to_json(m) FROM employee_current_pay m
    UNION ALL SELECT 'employee_latest_rating', to_json(m) FROM employee_latest_rating m
    UNION ALL SELECT 'monthly_roster', to_json(m) FROM monthly_roster m
    UNION ALL SELECT 'engagement_theme_rollup', to_json(m) FROM engagement_theme_rollup m
    UNION ALL SELECT 'attrition_grid', to_json(m) FROM attrition_grid m
    UNION ALL SELECT 'workforce_grid', to_json(m) FROM workforce_grid m
    UNION ALL SELECT 'compensation_grid', to_json(m) FROM compensation_grid m
    UNION ALL SELECT 'recruiting_grid', to_json(m) FROM recruiting_grid m
    UNION ALL SELECT 'roster_mart', to_json(m) FROM roster_mart m
    UNION ALL SELECT 'attrition_mart', to_json(m) FROM attrition_mart m
    UNION ALL SELECT 'workforce_mart', to_json(m) FROM workforce_mart m
    UNION ALL SELECT 'compensation_mart', to_json(m) FROM compensation_mart m
    UNION ALL SELECT 'recruiting_mart', to_json(m) FROM recruiting_mart m
    UNION ALL SELECT 'requisition_funnel_mart', to_json(m) FROM requisition_funnel_mart m
    UNION ALL SELECT 'engagement_mart', to_json(m) FROM engagement_mart m
    UNION ALL SELECT 'performance_mart', to_json(m) FROM performance_mart m
), rules AS (
    SELECT * FROM quality_rules WHERE layer_name <> 'staging'
), seen AS (
    SELECT model_name, tested_column, json_exists(record, tested_column) AS is_column,
           record ->> tested_column AS value, count(*) AS copies
    FROM records JOIN (SELECT DISTINCT model_name, tested_column FROM rules) USING (model_name)
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN is_column IS NOT TRUE THEN NULL
                   WHEN test_kind = 'not_null' THEN value IS NULL
                   WHEN test_kind = 'unique' THEN value IS NOT NULL AND copies > 1
                   WHEN test_kind = 'accepted_values'
                       THEN value IS NOT NULL AND NOT coalesce(list_contains(accepted_values, value), false)
              END::INT AS breaks
    FROM rules LEFT JOIN seen USING (model_name, tested_column)
)
SELECT rule_id, model_name, tested_column, test_kind,
       CASE max(breaks) WHEN 0 THEN 'pass' WHEN 1 THEN 'fail' ELSE 'error' END AS status,
       sum(breaks * if(value IS NULL, copies, 1))::BIGINT AS failures,
       sum(breaks * copies)::BIGINT AS failing_rows
FROM judged
GROUP BY rule_id, model_name, tested_column, test_kind
