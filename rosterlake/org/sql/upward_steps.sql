-- Each employee with everyone met on the way up, themselves first, until someone would repeat.
WITH RECURSIVE way(employee_id, reached_id, next_id, steps, visited) AS (
    SELECT employee_id, employee_id, manager_id, 0::BIGINT, [employee_id] FROM latest_employee_snapshot
    UNION ALL
    SELECT way.employee_id, boss.employee_id, boss.manager_id, steps + 1,
           list_append(visited, boss.employee_id)
    FROM way JOIN latest_employee_snapshot boss ON boss.employee_id = next_id
    WHERE NOT list_contains(visited, boss.employee_id)
)
SELECT * FROM way
