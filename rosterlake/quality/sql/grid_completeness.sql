WITH cells(table_name, in_grid, report_month, segment) AS (
    SELECT 'attrition_mart', in_grid, report_month,
           [department, sub_department, job_level, level_group, tenure_bucket, top_performer_flag, gender,
            race_ethnicity]
    FROM (SELECT *, true AS in_grid FROM attrition_grid UNION ALL BY NAME SELECT * FROM attrition_mart)
    UNION ALL
    SELECT 'workforce_mart', in_grid, report_month,
           [department, sub_department, job_level, level_group, gender, race_ethnicity,
               manager_status::VARCHAR]
    FROM (SELECT *, true AS in_grid FROM workforce_grid UNION ALL BY NAME SELECT * FROM workforce_mart)
    UNION ALL
    SELECT 'compensation_mart', in_grid, report_month,
           [department, sub_department, job_level, level_group, gender, race_ethnicity, latest_perf_rating]
    FROM (SELECT *, true AS in_grid FROM compensation_grid UNION ALL BY NAME SELECT * FROM compensation_mart)
    UNION ALL
    SELECT 'recruiting_mart', in_grid, report_month,
           [department, sub_department, job_level, candidate_source, candidate_origin, candidate_recruiter,
            candidate_hiring_manager]
    FROM (SELECT *, true AS in_grid FROM recruiting_grid UNION ALL BY NAME SELECT * FROM recruiting_mart)
)
SELECT table_name, count(DISTINCT segment) FILTER (in_grid) AS segments,
       count(DISTINCT segment) FILTER (in_grid AND list_count(segment) < len(segment)) AS segments_with_null,
       63 * segments AS expected_cells,
       count(DISTINCT (segment, report_month)) FILTER (in_grid IS NULL AND segment IS NOT NULL)
           AS present_cells,
       expected_cells - present_cells AS missing_cells, count(segment) FILTER (in_grid IS NULL) AS mart_rows
FROM (VALUES ('attrition_mart'), ('workforce_mart'), ('compensation_mart'), ('recruiting_mart'))
    marts(table_name)
LEFT JOIN cells USING (table_name)
GROUP BY table_name
