WITH reviews AS (
    SELECT cycle_name AS review_cycle, department, read_rating(score) AS given,
           read_rating(calibrated_score) AS adjusted, coalesce(adjusted, given) AS settled
    FROM raw_performance
    LEFT JOIN latest_employee_snapshot ON employee_id = reviewee_email
    WHERE response_type = 'manager' AND question = 'Performance Category'
)
SELECT review_cycle, department, count(*) AS reviews, count(adjusted) AS calibrated,
       count(*) FILTER (settled > given) AS raised, count(*) FILTER (settled < given) AS lowered,
       (raised + lowered) / count(*) AS moved_share, avg(given) AS avg_manager_rating,
       avg(settled) AS avg_final_rating, avg(settled - given) AS avg_shift,
       avg(abs(settled - given)) AS avg_abs_shift, avg((given >= 4)::INT) AS manager_high_share,
       avg((settled >= 4)::INT) AS final_high_share
FROM reviews
WHERE review_cycle IS NOT NULL AND given IS NOT NULL
GROUP BY review_cycle, department
