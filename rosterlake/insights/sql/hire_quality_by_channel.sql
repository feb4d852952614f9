SELECT candidate_origin, candidate_source, count(*) AS hires,
       count(*) FILTER (hire_date <= DATE '2025-03-31') AS matured_hires,
       count(*) FILTER (hire_date <= DATE '2025-03-31'
                        AND (termination_date IS NULL OR termination_date - hire_date >= 365))
                            AS retained_hires,
       retained_hires / nullif(matured_hires, 0) AS first_year_retention,
       count(latest_perf_rating_numeric) AS rated_hires, avg(latest_perf_rating_numeric) AS avg_rating,
       count(*) FILTER (latest_perf_rating_numeric >= 4) / nullif(rated_hires, 0) AS top_rated_share
FROM employee_hire_source
JOIN latest_employee_snapshot USING (employee_id)
LEFT JOIN employee_latest_rating USING (employee_id)
GROUP BY candidate_origin, candidate_source
