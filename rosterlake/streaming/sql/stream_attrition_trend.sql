SELECT * FROM attrition_department_trend
