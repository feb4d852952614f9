WITH scored AS (
    SELECT * REPLACE (is_a_manager::VARCHAR AS is_a_manager),
           CASE WHEN enps >= 9 THEN 'Promoter' WHEN enps >= 7 THEN 'Passive' ELSE 'Detractor' END AS class
    FROM stage_engagement WHERE ees_cycle IS NOT NULL AND enps BETWEEN 0 AND 10
)
SELECT ees_cycle AS survey_cycle, dimension, segment, count(*) AS responses,
       count(*) FILTER (enps >= 9) AS promoters, count(*) FILTER (enps IN (7, 8)) AS passives,
       count(*) FILTER (enps <= 6) AS detractors, 100 * (promoters - detractors) / responses AS enps_score,
       count(*) FILTER (enps_category IS DISTINCT FROM class) AS mislabeled
FROM scored
UNPIVOT INCLUDE NULLS (segment FOR dimension IN (sub_department, job_level, tenure_bucket, is_a_manager))
GROUP BY ees_cycle, dimension, segment
