-- The roster rows that the reporting marts count.
SELECT * FROM roster_mart WHERE employment_type = 'Full Time'
