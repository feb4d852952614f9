WITH declared(rule_name, test_kind, model_name) AS (VALUES
    ('stage_employees', 'key', 'stage_employees'),
    ('stage_performance', 'key', 'stage_performance'),
    ('stage_recruiting', 'key', 'stage_recruiting'),
    ('stage_engagement', 'key', 'stage_engagement'),
    ('stage_comp_bands', 'key', 'stage_comp_bands'),
    ('stage_job_history', 'key', 'stage_job_history'),
    ('monthly_roster', 'key', 'monthly_roster'),
    ('roster_mart', 'key', 'roster_mart'),
    ('attrition_mart', 'key', 'attrition_mart'),
    ('workforce_mart', 'key', 'workforce_mart'),
    ('compensation_mart', 'key', 'compensation_mart'),
    ('recruiting_mart', 'key', 'recruiting_mart'),
    ('requisition_funnel_mart', 'key', 'requisition_funnel_mart'),
    ('engagement_mart', 'key', 'engagement_mart'),
    ('performance_mart', 'key', 'performance_mart'),
    ('manager', 'reference', 'monthly_roster'),
    ('manager_month', 'reference', 'roster_mart'),
    ('requisition', 'reference', 'stage_employees'),
    ('job_title', 'reference', 'stage_employees'),
    ('reviewee', 'reference', 'stage_performance')
), judged(rule_name, row_count, fails) AS (
    SELECT 'stage_employees', count(*), count(*) > 1 FROM stage_employees GROUP BY employee_id, report_date
    UNION ALL
    SELECT 'stage_performance', count(*), count(*) > 1 FROM stage_performance GROUP BY employee_id, cycle_name
    UNION ALL
    SELECT 'stage_recruiting', count(*), count(*) > 1 FROM stage_recruiting GROUP BY candidate_id
    UNION ALL
    SELECT 'stage_engagement', count(*), count(*) > 1 FROM stage_engagement GROUP BY anonymized_user_id, ees_cycle,
        ees_question
    UNION ALL
    SELECT 'stage_comp_bands', count(*), count(*) > 1 FROM stage_comp_bands GROUP BY job_title
    UNION ALL
    SELECT 'stage_job_history', count(*), count(*) > 1 FROM stage_job_history GROUP BY employee_id, effective_date,
        change_type
    UNION ALL
    SELECT 'monthly_roster', count(*), count(*) > 1 FROM monthly_roster GROUP BY employee_id, report_month
    UNION ALL
    SELECT 'roster_mart', count(*), count(*) > 1 FROM roster_mart GROUP BY employee_id, report_month
    UNION ALL
    SELECT 'attrition_mart', count(*), count(*) > 1 FROM attrition_mart GROUP BY report_month, department,
        sub_department, job_level, level_group, tenure_bucket, top_performer_flag, gender, race_ethnicity
    UNION ALL
    SELECT 'workforce_mart', count(*), count(*) > 1 FROM workforce_mart GROUP BY report_month, department,
        sub_department, job_level, level_group, gender, race_ethnicity, manager_status
    UNION ALL
    SELECT 'compensation_mart', count(*), count(*) > 1 FROM compensation_mart GROUP BY report_month, department,
        sub_department, job_level, level_group, gender, race_ethnicity, latest_perf_rating
    UNION ALL
    SELECT 'recruiting_mart', count(*), count(*) > 1 FROM recruiting_mart GROUP BY report_month, department,
        sub_department, job_level, candidate_source, candidate_origin, candidate_recruiter, candidate_hiring_manager
    UNION ALL
    SELECT 'requisition_funnel_mart', count(*), count(*) > 1 FROM requisition_funnel_mart GROUP BY requisition_id
    UNION ALL
    SELECT 'engagement_mart', count(*), count(*) > 1 FROM engagement_mart GROUP BY survey_cycle, department, theme
    UNION ALL
    SELECT 'performance_mart', count(*), count(*) > 1 FROM performance_mart GROUP BY employee_id, review_cycle
    UNION ALL
    SELECT 'manager', count(*), manager_id IS NOT NULL AND NOT EXISTS (FROM stage_employees target WHERE
        target.employee_id = own.manager_id) FROM monthly_roster own GROUP BY manager_id
    UNION ALL
    SELECT 'manager_month', count(*), manager_id IS NOT NULL AND report_month IS NOT NULL AND NOT EXISTS (FROM
        roster_mart target WHERE target.employee_id = own.manager_id AND target.report_month = own.report_month)
        FROM roster_mart own GROUP BY manager_id, report_month
    UNION ALL
    SELECT 'requisition', count(*), requisition_id IS NOT NULL AND NOT EXISTS (FROM stage_recruiting target WHERE
        target.requisition_id = own.requisition_id) FROM stage_employees own GROUP BY requisition_id
    UNION ALL
    SELECT 'job_title', count(*), job_title IS NOT NULL AND NOT EXISTS (FROM stage_comp_bands target WHERE
        target.job_title = own.job_title) FROM stage_employees own GROUP BY job_title
    UNION ALL
    SELECT 'reviewee', count(*), employee_id IS NOT NULL AND NOT EXISTS (FROM stage_employees target WHERE
        target.employee_id = own.employee_id) FROM stage_performance own GROUP BY employee_id
)
SELECT rule_name, test_kind, model_name, if(bool_or(fails), 'fail', 'pass') AS status,
       coalesce(sum(row_count), 0)::BIGINT AS checked_rows, count(*) FILTER (fails) AS failures,
       coalesce(sum(row_count) FILTER (fails), 0)::BIGINT AS failing_rows
FROM declared LEFT JOIN judged USING (rule_name)
GROUP BY ALL
