SELECT report_month, department, sub_department, job_level, level_group, tenure_bucket,
       top_performer_flag, gender, race_ethnicity,
       count(*) FILTER (is_active) AS end_month_headcount,
       count(*) FILTER (counts) AS total_terminations,
       count(*) FILTER (counts AND termination_type = 'Voluntary') AS voluntary_terminations,
       count(*) FILTER (counts AND termination_type = 'Involuntary') AS involuntary_terminations,
       count(*) FILTER (counts AND top_performer_flag = 'Y') AS top_performer_terminations,
       count(*) FILTER (counts AND is_regrettable_termination = 'Regrettable') AS regrettable_terminations,
       count(*) FILTER (is_rif_termination) AS rif_terminations,
       count(*) FILTER (counts OR is_rif_termination) AS total_terminations_plus_rif
FROM (SELECT *, is_attrition_eligible_term AS counts FROM full_time_roster
      UNION ALL BY NAME
      SELECT * FROM attrition_grid)
GROUP BY ALL
