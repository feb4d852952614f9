WITH keyed(model_name, key) AS (
    SELECT 'stage_employees', [employee_id, report_date::VARCHAR] FROM stage_employees
    UNION ALL SELECT 'stage_performance', [employee_id, cycle_name] FROM stage_performance
    UNION ALL SELECT 'stage_recruiting', [candidate_id] FROM stage_recruiting
    UNION ALL SELECT 'stage_engagement', [anonymized_user_id, ees_cycle, ees_question] FROM stage_engagement
    UNION ALL SELECT 'stage_comp_bands', [job_title] FROM stage_comp_bands
    UNION ALL SELECT 'stage_job_history', [employee_id, effective_date::VARCHAR, change_type]
              FROM stage_job_history
)
SELECT model_name, key[1] AS key_1, key[2] AS key_2, key[3] AS key_3, count(*) AS row_count
FROM keyed
WHERE list_count(key) = len(key)
GROUP BY ALL
HAVING count(*) > 1
