WITH groups AS (
    SELECT report_month, department, level_group, attribute, group_value, count(*) AS headcount
    FROM full_time_roster UNPIVOT INCLUDE NULLS (group_value FOR attribute IN (gender, race_ethnicity))
    WHERE is_active GROUP BY ALL
)
SELECT *,
       headcount / sum(headcount) OVER (PARTITION BY report_month, attribute, department, level_group)
           AS share,
       sum(headcount) OVER (PARTITION BY report_month, attribute, group_value)
           / sum(headcount) OVER (PARTITION BY report_month, attribute) AS company_share,
       share / company_share AS parity
FROM groups
