SELECT table_name, row_count, column_count, count(rule_id) AS tests_run,
       count(*) FILTER (status <> 'pass') AS tests_failed
FROM table_sizes
LEFT JOIN (SELECT * FROM staging_tests UNION ALL SELECT * FROM model_tests) ON model_name = table_name
GROUP BY ALL
