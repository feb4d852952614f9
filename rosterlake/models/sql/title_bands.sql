-- The first band entered for each title.
SELECT DISTINCT ON (job_title) * FROM stage_comp_bands WHERE job_title IS NOT NULL ORDER BY job_code
