WITH cells AS (
    SELECT *,
           (sum(total_terminations) OVER twelve)::BIGINT AS ttm_total_terminations,
           (sum(voluntary_terminations) OVER twelve)::BIGINT AS ttm_voluntary_terminations,
           (sum(top_performer_terminations) OVER twelve)::BIGINT AS ttm_top_performer_terminations,
           (sum(regrettable_terminations) OVER twelve)::BIGINT AS ttm_regrettable_terminations,
           avg(end_month_headcount) OVER twelve AS ttm_avg_headcount,
           nullif(ttm_avg_headcount, 0) AS year_base,
           ttm_total_terminations / year_base AS ttm_overall_attrition_rate,
           ttm_voluntary_terminations / year_base AS ttm_voluntary_attrition_rate,
           ttm_top_performer_terminations / year_base AS ttm_top_performer_attrition_rate,
           ttm_regrettable_terminations / year_base AS ttm_regrettable_attrition_rate,
           (sum(total_terminations) OVER three)::BIGINT AS r3m_total_terminations,
           (sum(voluntary_terminations) OVER three)::BIGINT AS r3m_voluntary_terminations,
           (sum(top_performer_terminations) OVER three)::BIGINT AS r3m_top_performer_terminations,
           (sum(regrettable_terminations) OVER three)::BIGINT AS r3m_regrettable_terminations,
           avg(end_month_headcount) OVER three AS r3m_avg_headcount,
           nullif(r3m_avg_headcount, 0) / 4 AS quarter_base,
           r3m_total_terminations / quarter_base AS r3m_overall_attrition_rate_annualized,
           r3m_voluntary_terminations / quarter_base AS r3m_voluntary_attrition_rate_annualized,
           r3m_top_performer_terminations / quarter_base AS r3m_top_performer_attrition_rate_annualized,
           r3m_regrettable_terminations / quarter_base AS r3m_regrettable_attrition_rate_annualized
    FROM (SELECT *, [department, sub_department, job_level, level_group, tenure_bucket,
                     top_performer_flag, gender, race_ethnicity] AS segment
          FROM attrition_cell_counts)
    WINDOW twelve AS (PARTITION BY segment ORDER BY report_month ROWS 11 PRECEDING),
           three AS (PARTITION BY segment ORDER BY report_month ROWS 2 PRECEDING)
)
SELECT m.*, c.* EXCLUDE (report_month, segment, year_base, quarter_base), COLUMNS('^(orgwide|dept)_')
FROM cells c
JOIN report_months m USING (report_month)
LEFT JOIN attrition_company_trend USING (report_month)
LEFT JOIN attrition_department_trend d
    ON d.report_month = c.report_month AND d.department IS NOT DISTINCT FROM c.department
