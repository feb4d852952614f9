-- The size of each table that a build stores.
SELECT 'calendar_days' AS table_name, count(*) AS row_count, 7::BIGINT AS column_count FROM calendar_days
UNION ALL SELECT 'roster_mart', count(*), 49 FROM roster_mart
UNION ALL SELECT 'attrition_mart', count(*), 50 FROM attrition_mart
UNION ALL SELECT 'workforce_mart', count(*), 22 FROM workforce_mart
UNION ALL SELECT 'compensation_mart', count(*), 22 FROM compensation_mart
UNION ALL SELECT 'recruiting_mart', count(*), 35 FROM recruiting_mart
UNION ALL SELECT 'requisition_funnel_mart', count(*), 18 FROM requisition_funnel_mart
UNION ALL SELECT 'engagement_mart', count(*), 18 FROM engagement_mart
UNION ALL SELECT 'performance_mart', count(*), 12 FROM performance_mart
