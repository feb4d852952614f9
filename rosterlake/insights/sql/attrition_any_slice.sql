WITH slices AS (
    SELECT report_month,
           coalesce(nullif(concat_ws(',',
               if(grouping(department) = 0, 'department', NULL),
               if(grouping(level_group) = 0, 'level_group', NULL),
               if(grouping(tenure_bucket) = 0, 'tenure_bucket', NULL),
               if(grouping(top_performer_flag) = 0, 'top_performer_flag', NULL)), ''), 'company')
                   AS sliced_by,
           department, level_group, tenure_bucket, top_performer_flag,
           sum(end_month_headcount)::BIGINT AS end_month_headcount,
           sum(total_terminations)::BIGINT AS total_terminations
    FROM attrition_cell_counts
    GROUP BY report_month, CUBE (department, level_group, tenure_bucket, top_performer_flag)
), rates AS (
    SELECT *, (sum(total_terminations) OVER twelve)::BIGINT AS ttm_terminations,
           avg(end_month_headcount) OVER twelve AS ttm_avg_headcount,
           ttm_terminations / nullif(ttm_avg_headcount, 0) AS ttm_attrition_rate
    FROM slices
    WINDOW twelve AS (PARTITION BY sliced_by, department, level_group, tenure_bucket, top_performer_flag
                      ORDER BY report_month ROWS 11 PRECEDING)
)
SELECT r.*, r.ttm_attrition_rate / nullif(c.ttm_attrition_rate, 0) AS ratio_to_company
FROM rates r JOIN rates c ON c.report_month = r.report_month AND c.sliced_by = 'company'
