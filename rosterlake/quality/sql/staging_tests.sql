SELECT rule_id, model_name, tested_column, test_kind,
       CASE max(breaks) WHEN 0 THEN 'pass' WHEN 1 THEN 'fail' ELSE 'error' END AS status,
       sum(breaks * if(value IS NULL, copies, 1))::BIGINT AS failures,
       sum(breaks * copies)::BIGINT AS failing_rows
FROM staging_verdicts
GROUP BY rule_id, model_name, tested_column, test_kind
