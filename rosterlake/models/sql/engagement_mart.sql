WITH themes AS (
    SELECT ees_cycle AS survey_cycle, ees_theme_name AS theme, avg(response_likert) AS score,
           count(*) AS answers, avg((response_likert >= 4)::INT) AS favorable
    FROM raw_ees_responses WHERE response_likert IS NOT NULL GROUP BY ALL
), theme_changes AS (
    SELECT survey_cycle, theme, score AS orgwide_theme_avg_score, answers AS orgwide_response_count,
           favorable AS orgwide_favorable_pct,
           score - lag(score) OVER cycles AS orgwide_theme_avg_score_delta,
           favorable - lag(favorable) OVER cycles AS orgwide_favorable_pct_delta
    FROM themes
    WINDOW cycles AS (PARTITION BY theme ORDER BY survey_cycle NULLS FIRST)
), promoters AS (
    SELECT ees_cycle AS survey_cycle,
           avg(CASE enps_category WHEN 'Promoter' THEN 100 WHEN 'Detractor' THEN -100 ELSE 0 END) AS score
    FROM raw_ees_responses WHERE enps IS NOT NULL GROUP BY ALL
), promoter_changes AS (
    SELECT survey_cycle, score AS orgwide_enps_score,
           score - lag(score) OVER (ORDER BY survey_cycle NULLS FIRST) AS orgwide_enps_score_delta
    FROM promoters
)
SELECT *
FROM engagement_theme_rollup
LEFT JOIN theme_changes USING (survey_cycle, theme)
LEFT JOIN promoter_changes USING (survey_cycle)
