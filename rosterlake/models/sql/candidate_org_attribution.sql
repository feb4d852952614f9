SELECT candidate_id, requisition_id, employee_id,
       coalesce(month_of(start_date), month_of(offer_extended_date)) AS report_month,
       coalesce(own_department, opening_department) AS department,
       coalesce(own_sub_department, opening_sub_department) AS sub_department,
       coalesce(own_level, opening_level) AS job_level,
       candidate_source, candidate_origin, candidate_recruiter, candidate_hiring_manager, time_to_fill_days,
       offer_accepted IS TRUE AS is_hire,
       is_hire AND coalesce(origin, 'internal') <> 'internal' AS is_external_hire,
       offer_extended_date IS NOT NULL AS is_offer_extended,
       offer_accept_date IS NOT NULL AS is_offer_accepted,
       is_offer_extended AND NOT is_offer_accepted AS is_offer_declined
FROM placed_applications
