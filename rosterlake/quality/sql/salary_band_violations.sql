SELECT employee_id, job_title, employee_zone, salary, comp_band_min, comp_band_max,
       CASE WHEN salary IS NULL THEN 'no_salary'
            WHEN comp_band_min + comp_band_max IS NULL THEN 'no_band'
            WHEN salary < comp_band_min THEN 'below_min'
            WHEN salary > comp_band_max THEN 'above_max' END AS problem,
       abs(salary - CASE problem WHEN 'below_min' THEN comp_band_min WHEN 'above_max' THEN comp_band_max END)
           AS distance
FROM employee_current_pay
WHERE problem IS NOT NULL
