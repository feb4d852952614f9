WITH rated AS (
    SELECT *, overall_rating_numeric AS rating,
           avg((overall_rating_numeric >= 4)::INT) OVER (PARTITION BY review_cycle) AS company_high_share
    FROM performance_mart WHERE review_cycle IS NOT NULL AND overall_rating_numeric IS NOT NULL
)
SELECT review_cycle, department, level_group, count(*) AS reviews,
       count(*) FILTER (rating = 1) AS rated_1, count(*) FILTER (rating = 2) AS rated_2,
       count(*) FILTER (rating = 3) AS rated_3, count(*) FILTER (rating = 4) AS rated_4,
       count(*) FILTER (rating = 5) AS rated_5, avg(rating) AS avg_rating,
       (rated_4 + rated_5) / reviews AS high_share, avg((is_top_performer = 'Y')::INT) AS top_performer_share,
       company_high_share, high_share / nullif(company_high_share, 0) AS inflation_index
FROM rated
GROUP BY review_cycle, department, level_group, company_high_share
