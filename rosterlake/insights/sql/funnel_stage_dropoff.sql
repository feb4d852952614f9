WITH candidates AS (
    SELECT DISTINCT *, year(read_date(candidate_application_date)) AS application_year,
           stage_rank_of(furthest_stage_reached) AS furthest
    FROM raw_offers_hires WHERE furthest IS NOT NULL
), stages(stage_name) AS (
    VALUES ('Applied'), ('Recruiter Screen'), ('Phone Screen'), ('Technical'), ('Onsite'), ('Offer'),
           ('Hired')
), passages AS (
    SELECT *, stage_rank_of(stage_name)::BIGINT AS stage_no,
           furthest = stage_no AND outcome = 'Archived' AS drops,
           if(drops, archive_reason, NULL) AS reason,
           count(reason) OVER (PARTITION BY application_year, origin, stage_no, reason) AS reason_count
    FROM candidates, stages
)
SELECT application_year, origin, stage_no, stage_name, count(*) FILTER (furthest >= stage_no) AS reached,
       count(*) FILTER (drops) AS dropped,
       if(stage_no < 7, count(*) FILTER (furthest > stage_no) / nullif(reached, 0), NULL) AS pass_rate,
       first(reason ORDER BY reason_count DESC, reason) AS top_reason
FROM passages
GROUP BY application_year, origin, stage_no, stage_name
