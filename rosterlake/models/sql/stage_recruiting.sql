SELECT candidate_id, requisition_id,
       CASE WHEN outcome = 'Hired' THEN work_email END AS employee_id,
       read_date(o.requisition_fill_start_date) AS requisition_fill_start_date,
       outcome, job AS job_title, job_status, recruiter, hiring_manager, origin,
       source_name AS application_channel, current_interview_stage, furthest_stage_reached,
       archive_reason, offer_decline_category,
       read_date(candidate_application_date) AS application_date,
       read_date(candidate_stage_1_interview_date) AS stage_1_interview_date,
       read_date(candidate_stage_2_interview_date) AS stage_2_interview_date,
       read_date(candidate_offer_stage_entered_date) AS offer_extended_date,
       read_date(candidate_offer_accept_date) AS offer_accept_date,
       read_date(candidate_start_date) AS start_date,
       if(candidate_offer_accept_date IS NULL, false, outcome = 'Hired') AS offer_accepted,
       start_date - read_date(o.requisition_fill_start_date) AS time_to_fill_days,
       start_date - application_date AS time_to_hire_days
FROM raw_offers_hires o
LEFT JOIN (SELECT DISTINCT requisition_id, work_email FROM raw_employees WHERE work_email IS NOT NULL)
    USING (requisition_id)
