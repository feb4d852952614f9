WITH split AS (
    SELECT line_id, line_text,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){20}') AS well_formed,
           list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                          lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')) AS fields
    FROM raw_ats_lines
), judged AS (
    SELECT line_id,
           CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
                WHEN NOT well_formed THEN 'malformed'
                WHEN fields[1] = 'candidate_id' THEN 'header'
                WHEN fields[1] IS NULL THEN 'no_key'
                ELSE 'ok' END AS status,
           if(status = 'ok', fields, NULL) AS f
    FROM split
)
SELECT line_id, status, f[1] AS candidate_id, f[2] AS requisition_id, f[3] AS requisition_fill_start_date,
       f[4] AS outcome, f[5] AS job, f[6] AS job_status, f[7] AS recruiter, f[8] AS hiring_manager,
       f[9] AS origin, f[10] AS source_name, f[11] AS current_interview_stage,
       f[12] AS furthest_stage_reached,
       f[13] AS archive_reason, f[14] AS offer_decline_category, f[15] AS candidate_application_date,
       f[16] AS candidate_stage_1_interview_date, f[17] AS candidate_stage_2_interview_date,
       f[18] AS candidate_offer_stage_entered_date, f[19] AS candidate_offer_accept_date,
       f[20] AS candidate_start_date
FROM judged
