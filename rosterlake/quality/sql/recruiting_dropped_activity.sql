WITH listed AS (
    SELECT DISTINCT [department, sub_department, job_level, candidate_source, candidate_origin,
                     candidate_recruiter, candidate_hiring_manager] AS segment
    FROM recruiting_grid
)
SELECT candidate_id,
       CASE WHEN report_month IS NULL THEN 'no_month'
            WHEN report_month NOT BETWEEN DATE '2021-01-01' AND DATE '2026-03-01' THEN 'outside_calendar'
            WHEN segment IS NULL THEN 'no_segment' END AS reason,
       requisition_id, report_month, count(*) AS dropped_rows, count(*) FILTER (is_hire) AS dropped_hires,
       count(*) FILTER (is_offer_extended) AS dropped_offers
FROM candidate_org_attribution
LEFT JOIN listed ON segment IS NOT DISTINCT FROM
    [department, sub_department, job_level, candidate_source, candidate_origin, candidate_recruiter,
     candidate_hiring_manager]
WHERE (is_hire OR is_offer_extended OR is_offer_accepted) AND reason IS NOT NULL
GROUP BY ALL
