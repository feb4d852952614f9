WITH feeds(table_name, days) AS (
    SELECT 'raw_employees', list(loaded_at::DATE) FROM raw_employees
    UNION ALL SELECT 'raw_job_history', list(loaded_at::DATE) FROM raw_job_history
    UNION ALL SELECT 'raw_performance', list(loaded_at::DATE) FROM raw_performance
    UNION ALL SELECT 'raw_offers_hires', list(loaded_at::DATE) FROM raw_offers_hires
    UNION ALL SELECT 'raw_ats_lines', list(loaded_at::DATE) FROM raw_ats_lines
    UNION ALL SELECT 'raw_ees_responses', list(loaded_at::DATE) FROM raw_ees_responses
)
SELECT table_name, coalesce(len(days), 0) AS row_count, ordered[1] AS first_load_date,
       ordered[-1] AS last_load_date, coalesce(len(ordered), 0) AS load_days,
       list_max(list_transform(ordered, lambda day, i: ordered[i + 1] - day)) AS longest_gap_days,
       max(ordered[-1]) OVER () - ordered[-1] AS age_days, coalesce(age_days > 45, true) AS is_stale
FROM (SELECT *, list_sort(list_distinct(days)) AS ordered FROM feeds)
