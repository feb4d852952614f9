WITH facts AS (
    SELECT min(job) AS job_title, min(read_date(requisition_fill_start_date)) AS opening,
           CASE WHEN bool_or(outcome = 'Hired') THEN 'filled' WHEN bool_or(job_status = 'open') THEN 'open'
                ELSE 'cancelled' END AS fate,
           min(read_date(candidate_start_date)) FILTER (outcome = 'Hired') AS first_start,
           max(greatest(read_date(requisition_fill_start_date), read_date(candidate_application_date),
                        read_date(candidate_stage_1_interview_date), read_date(candidate_stage_2_interview_date),
                        read_date(candidate_offer_stage_entered_date), read_date(candidate_offer_accept_date),
                        read_date(candidate_start_date))) AS last_date
    FROM raw_offers_hires WHERE requisition_id IS NOT NULL GROUP BY requisition_id
), lives AS (
    SELECT department, opening, fate,
           if(fate = 'open', DATE 'infinity', greatest(opening, coalesce(first_start, last_date))) AS ending
    FROM facts LEFT JOIN title_bands USING (job_title) WHERE opening IS NOT NULL
), monthly AS (
    SELECT *, opening <= last_day(report_month) AND ending > last_day(report_month) AS is_open
    FROM report_months, lives
)
SELECT report_month, department, count(*) FILTER (month_of(opening) = report_month) AS opened,
       count(*) FILTER (fate = 'filled' AND month_of(ending) = report_month) AS filled,
       count(*) FILTER (fate = 'cancelled' AND month_of(ending) = report_month) AS cancelled,
       count(*) FILTER (is_open) AS still_open,
       avg(last_day(report_month) - opening) FILTER (is_open) AS avg_age_days
FROM monthly GROUP BY report_month, department
