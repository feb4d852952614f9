WITH scored AS (
    SELECT *, avg(response_likert) OVER (PARTITION BY ees_cycle) AS company_mean,
           avg(response_likert) OVER (PARTITION BY ees_cycle, ees_theme_name) AS theme_mean
    FROM raw_ees_responses
    WHERE ees_cycle IS NOT NULL AND ees_theme_name IS NOT NULL AND response_likert IS NOT NULL
), teams AS (
    SELECT ees_cycle AS survey_cycle, team, count(DISTINCT anonymized_user_id) AS respondents,
           count(*) AS response_count, avg(response_likert) AS avg_score,
           avg_score - company_mean AS company_gap,
           avg_score - lag(avg_score) OVER (PARTITION BY team ORDER BY ees_cycle) AS score_delta
    FROM scored GROUP BY ees_cycle, team, company_mean
), weakest AS (
    SELECT DISTINCT ON (ees_cycle, team) ees_cycle AS survey_cycle, team, ees_theme_name AS weakest_theme,
           avg(response_likert) - theme_mean AS weakest_theme_gap
    FROM scored GROUP BY ees_cycle, team, ees_theme_name, theme_mean
    ORDER BY round(weakest_theme_gap, 12), weakest_theme
)
SELECT * FROM teams JOIN weakest USING (survey_cycle, team)
