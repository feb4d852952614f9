WITH states AS (
    SELECT * FROM raw_offers_hires
    UNION ALL BY NAME
    SELECT p.* EXCLUDE (status), loaded_at
    FROM parse_candidate_changes p JOIN raw_ats_lines USING (line_id)
    WHERE status = 'ok'
)
SELECT DISTINCT ON (candidate_id) * EXCLUDE (loaded_at),
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN candidate_id IN (SELECT candidate_id FROM raw_offers_hires) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM states
ORDER BY loaded_at DESC, line_id DESC NULLS LAST
