SELECT requisition_id, count(*) AS total_applicants, count(*) FILTER (stage >= 2) AS total_screened,
       count(*) FILTER (stage >= 3) AS total_interviewed, count(*) FILTER (stage >= 6) AS total_offered,
       count(*) FILTER (outcome = 'Hired') AS total_hired, count(*) - count(outcome) AS total_undecided
FROM (SELECT *, stage_rank_of(furthest_stage_reached) AS stage FROM candidate_change_merge)
GROUP BY ALL
