WITH rated AS (
    SELECT DISTINCT ON (employee_id, cycle_name)
           employee_id, cycle_name AS review_cycle, overall_rating_numeric AS rating
    FROM loaded_ratings
    WHERE employee_id IS NOT NULL AND cycle_name IS NOT NULL AND overall_rating_numeric IS NOT NULL
    ORDER BY loaded_at DESC, rating DESC
)
SELECT *, lag(review_cycle) OVER history AS prior_cycle, lag(rating) OVER history AS prior_rating,
       rating - prior_rating AS rating_change,
       ['declining', 'stable', 'improving'][sign(rating_change) + 2] AS trend
FROM rated
WINDOW history AS (PARTITION BY employee_id ORDER BY review_cycle)
