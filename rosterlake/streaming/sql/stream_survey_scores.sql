WITH last_answers AS (
    SELECT DISTINCT ON (anonymized_user_id, ees_cycle, ees_question) *
    FROM raw_ees_responses
    WHERE anonymized_user_id IS NOT NULL AND ees_cycle IS NOT NULL AND ees_question IS NOT NULL
      AND response_likert IS NOT NULL
    ORDER BY loaded_at DESC, response_likert DESC, department DESC NULLS LAST, ees_theme_name DESC NULLS LAST
)
SELECT ees_cycle AS survey_cycle, department, ees_theme_name AS theme, count(*) AS response_count,
       avg(response_likert) AS theme_avg_score, avg((response_likert >= 4)::INT) AS favorable_pct
FROM last_answers
GROUP BY ALL
