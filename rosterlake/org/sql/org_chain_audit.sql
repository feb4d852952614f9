SELECT DISTINCT ON (employee_id) employee_id, steps AS depth, reached_id AS last_id,
       CASE WHEN next_id IS NULL THEN 'top' WHEN list_contains(visited, next_id) THEN 'loop' ELSE 'orphan' END
           AS chain_end,
       coalesce(next_id = employee_id, false) AS in_loop
FROM upward_steps
ORDER BY steps DESC
