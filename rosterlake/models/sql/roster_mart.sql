SELECT *, NOT is_terminated_this_month AS is_active,
       CASE WHEN compa_ratio BETWEEN 0.9 AND 1.1 THEN 'Within Band'
            WHEN compa_ratio < 1 THEN 'Below Band'
            WHEN compa_ratio > 1 THEN 'Above Band' END AS band_position_label
FROM monthly_roster
