WITH candidates AS (
    SELECT DISTINCT candidate_id, department,
           [application_date, stage_1_interview_date, stage_2_interview_date, offer_extended_date,
            offer_accept_date, start_date] AS milestones
    FROM stage_recruiting LEFT JOIN title_bands USING (job_title)
), legs(leg, begins, ends) AS (
    VALUES ('to_first_interview', 1, 2), ('to_second_interview', 2, 3), ('to_offer', 3, 4),
           ('to_acceptance', 4, 5), ('to_start', 5, 6), ('time_to_hire', 1, 6)
), waits AS (
    SELECT department, leg, milestones[ends] AS ended, ended - milestones[begins] AS days FROM candidates, legs
)
SELECT quarter_of(ended) AS report_quarter, department, leg, count(*) AS candidates, avg(days) AS avg_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS p50_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days
FROM waits
WHERE days IS NOT NULL
GROUP BY ALL
