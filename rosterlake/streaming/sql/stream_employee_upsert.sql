SELECT * FROM latest_employee_snapshot
