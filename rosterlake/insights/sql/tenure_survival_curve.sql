SELECT *, product(1 - hazard) OVER (PARTITION BY department ORDER BY tenure_months) AS survival
FROM (SELECT department, tenure_months, count(*) AS at_risk,
             count(*) FILTER (is_attrition_eligible_term) AS exits, exits / at_risk AS hazard
      FROM employee_months WHERE employment_type = 'Full Time' GROUP BY department, tenure_months)
