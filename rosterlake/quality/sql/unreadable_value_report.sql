WITH dates AS (
    SELECT 'raw_employees' AS table_name, COLUMNS('_date$') FROM raw_employees
    UNION ALL BY NAME SELECT 'raw_job_history' AS table_name, COLUMNS('_date$') FROM raw_job_history
    UNION ALL BY NAME SELECT 'raw_offers_hires' AS table_name, COLUMNS('_date$') FROM raw_offers_hires
    UNION ALL BY NAME SELECT 'raw_ees_responses' AS table_name, COLUMNS('_date$') FROM raw_ees_responses
), checked AS (
    SELECT table_name, column_name, raw_value, read_date(raw_value) IS NULL AS is_unreadable
    FROM dates UNPIVOT (raw_value FOR column_name IN (COLUMNS('_date$')))
    UNION ALL
    SELECT 'raw_comp_bands', column_name, raw_value, read_money(raw_value) IS NULL
    FROM raw_comp_bands UNPIVOT (raw_value FOR column_name IN (COLUMNS('_salary$')))
    UNION ALL
    SELECT 'raw_performance', 'score', score, read_rating(score) IS NULL
    FROM raw_performance
    WHERE response_type = 'manager' AND question = 'Performance Category' AND score IS NOT NULL
)
SELECT table_name, column_name, raw_value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
FROM checked
GROUP BY table_name, column_name, raw_value, is_unreadable
QUALIFY is_unreadable
