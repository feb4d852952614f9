SELECT job_title, job_code, department, job_level,
       zone_a_min_salary, zone_a_mid_salary, zone_a_max_salary,
       round_even(zone_a_min_salary * 19 / 20, 0) AS derived_b_min,
       round_even(zone_a_mid_salary * 19 / 20, 0) AS derived_b_mid,
       round_even(zone_a_max_salary * 19 / 20, 0) AS derived_b_max,
       zone_b_mid_salary AS listed_b_mid,
       (SELECT count(DISTINCT r.job_code) FROM raw_comp_bands r
        WHERE r.title = b.job_title AND r.job_code <> b.job_code) AS dropped_codes
FROM title_bands b
