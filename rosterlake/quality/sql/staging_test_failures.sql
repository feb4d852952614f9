SELECT rule_id, model_name, tested_column, test_kind, value, copies AS row_count
FROM staging_verdicts
WHERE breaks = 1
