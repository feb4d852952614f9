WITH scores AS (
    SELECT ees_cycle AS survey_cycle, department, avg(response_likert) AS avg_score,
           avg_score - lag(avg_score) OVER (PARTITION BY department ORDER BY ees_cycle) AS score_delta
    FROM raw_ees_responses
    WHERE department IS NOT NULL AND response_likert IS NOT NULL
      AND ees_cycle SIMILAR TO '[0-9]{4} H[12] Engagement Survey'
    GROUP BY ees_cycle, department
)
SELECT s.*, count(*) FILTER (is_active) AS top_active_months,
       count(*) FILTER (is_attrition_eligible_term) AS top_terminations,
       12 * top_terminations / nullif(top_active_months, 0) AS top_attrition_annualized,
       coalesce(score_delta < 0 AND top_terminations > 0, false) AS is_warning
FROM scores s
LEFT JOIN full_time_roster r
    ON r.department = s.department AND top_performer_flag = 'Y' AND year(report_month) = survey_cycle[:4]::INT
   AND (month(report_month) + 5) // 6 = survey_cycle[7]::INT
GROUP BY survey_cycle, s.department, avg_score, score_delta
