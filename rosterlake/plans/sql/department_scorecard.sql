WITH cells AS (
    SELECT report_month, department, sum(headcount)::BIGINT AS headcount, sum(net_change)::BIGINT AS net_change,
           strftime(report_month, '%Y-%m') AS month
    FROM workforce_mart GROUP BY report_month, department
), dated AS (
    SELECT *,
        (SELECT max(survey_cycle) FROM engagement_mart
         WHERE regexp_full_match(survey_cycle, '[0-9]{4} H[12] Engagement Survey')
           AND survey_cycle[:4] || if(survey_cycle LIKE '%H1%', '-06', '-12') <= month) AS survey_cycle,
        (SELECT max(review_cycle) FROM performance_mart
         WHERE regexp_full_match(review_cycle, '[0-9]{4} (Mid-Year|Year-End) Review Cycle')
           AND review_cycle[:4] || if(review_cycle LIKE '%Mid%', '-06', '-12') <= month) AS review_cycle
    FROM cells
)
SELECT report_month, department, headcount, net_change,
    (SELECT max(dept_ttm_overall_attrition_rate) FROM attrition_mart m
     WHERE m.report_month = c.report_month AND m.department IS NOT DISTINCT FROM c.department)
        AS dept_ttm_overall_attrition_rate,
    (SELECT max(orgwide_ttm_overall_attrition_rate) FROM attrition_mart m WHERE m.report_month = c.report_month)
        AS orgwide_ttm_overall_attrition_rate,
    (SELECT sum(ttm_sum_time_to_fill) / nullif(sum(ttm_external_hires_for_ttf), 0) FROM recruiting_mart m
     WHERE m.report_month = c.report_month AND m.department IS NOT DISTINCT FROM c.department)
        AS dept_ttm_avg_time_to_fill,
    (SELECT max(orgwide_ttm_avg_time_to_fill) FROM recruiting_mart m WHERE m.report_month = c.report_month)
        AS orgwide_ttm_avg_time_to_fill,
    (SELECT max(dept_avg_compa_ratio) FROM compensation_mart m
     WHERE m.report_month = c.report_month AND m.department IS NOT DISTINCT FROM c.department) AS dept_avg_compa_ratio,
    (SELECT max(orgwide_avg_compa_ratio) FROM compensation_mart m WHERE m.report_month = c.report_month)
        AS orgwide_avg_compa_ratio,
    survey_cycle,
    (SELECT weighted_avg(favorable_pct, response_count) FROM engagement_mart m
     WHERE m.survey_cycle = c.survey_cycle AND m.department IS NOT DISTINCT FROM c.department) AS dept_favorable_pct,
    (SELECT weighted_avg(favorable_pct, response_count) FROM engagement_mart m WHERE m.survey_cycle = c.survey_cycle)
        AS orgwide_favorable_pct,
    review_cycle,
    (SELECT avg((overall_rating_numeric >= 4)::INT) FROM performance_mart m
     WHERE m.review_cycle = c.review_cycle AND m.department IS NOT DISTINCT FROM c.department)
        AS dept_high_rating_share,
    (SELECT avg((overall_rating_numeric >= 4)::INT) FROM performance_mart m WHERE m.review_cycle = c.review_cycle)
        AS orgwide_high_rating_share
FROM dated c
