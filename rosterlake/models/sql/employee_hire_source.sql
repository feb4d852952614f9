SELECT DISTINCT ON (employee_id)
       employee_id, candidate_id, requisition_id, start_date, application_channel AS candidate_source,
       origin AS candidate_origin, recruiter AS candidate_recruiter,
       hiring_manager AS candidate_hiring_manager
FROM stage_recruiting
WHERE employee_id IS NOT NULL
ORDER BY start_date DESC NULLS LAST, candidate_id DESC
