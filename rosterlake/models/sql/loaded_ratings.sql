-- Staged official ratings that still know when they were loaded.
SELECT reviewee_email AS employee_id, reviewee_name, cycle_name, reviewer_name, reviewer_email,
       read_rating(score) AS overall_rating_numeric,
       CASE score_description
           WHEN '1 - Outstanding' THEN 'Significantly Exceeds Expectations'
           WHEN '2 - Exceeds Expectations' THEN 'Exceeds Expectations'
           WHEN '3 - Strong Contributor' THEN 'Meets Expectations'
           WHEN '4 - Partially Meets Expectations' THEN 'Partially Meets Expectations'
           WHEN '5 - Does Not Meet Expectations' THEN 'Does Not Meet Expectations'
       END AS overall_rating,
       response_text, loaded_at
FROM raw_performance
WHERE response_type = 'manager' AND question = 'Performance Category'
