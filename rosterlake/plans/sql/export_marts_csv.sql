SELECT *, (sum(row_count) OVER ())::BIGINT AS total_rows FROM table_sizes WHERE table_name <> 'calendar_days'
