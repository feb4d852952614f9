-- Applications with the place of their employee and the place of their opening.
WITH person AS (
    SELECT DISTINCT employee_id, department, sub_department, job_level FROM monthly_roster
), filled_in AS (
    SELECT DISTINCT requisition_id, sub_department FROM stage_recruiting JOIN person USING (employee_id)
)
SELECT a.*, application_channel AS candidate_source, origin AS candidate_origin,
       recruiter AS candidate_recruiter, hiring_manager AS candidate_hiring_manager,
       p.department AS own_department, p.sub_department AS own_sub_department, p.job_level AS own_level,
       b.department AS opening_department, f.sub_department AS opening_sub_department,
       b.job_level AS opening_level
FROM stage_recruiting a
LEFT JOIN person p USING (employee_id)
LEFT JOIN filled_in f USING (requisition_id)
LEFT JOIN title_bands b USING (job_title)
