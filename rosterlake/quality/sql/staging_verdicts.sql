-- Each staging rule against each value of its column. Columns are discovered from a model's rows,
-- so this statement needs every model to have some.
WITH records(model_name, record) AS (
    SELECT 'stage_employees', to_json(m) FROM stage_employees m
    UNION ALL SELECT 'stage_performance', to_json(m) FROM stage_performance m
    UNION ALL SELECT 'stage_recruiting', to_json(m) FROM stage_recruiting m
    UNION ALL SELECT 'stage_engagement', to_json(m) FROM stage_engagement m
    UNION ALL SELECT 'stage_comp_bands', to_json(m) FROM stage_comp_bands m
    UNION ALL SELECT 'stage_job_history', to_json(m) FROM stage_job_history m
), rules AS (
    SELECT * FROM quality_rules WHERE layer_name = 'staging'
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
SELECT * FROM judged
