-- Every snapshot with its band and compa-ratio. Whole-number arithmetic keeps the rounding exact.
WITH zone_bands(job_title, employee_zone, comp_band_min, comp_band_mid, comp_band_max) AS (
    SELECT job_title, 'ZONE A', zone_a_min_salary, zone_a_mid_salary, zone_a_max_salary FROM title_bands
    UNION ALL
    SELECT job_title, 'ZONE B', zone_b_min_salary, zone_b_mid_salary, zone_b_max_salary FROM title_bands
)
SELECT *, nullif(abs(comp_band_mid * 10000)::HUGEINT, 0) AS scaled_mid,
       sign(salary) * sign(comp_band_mid)
           * ((abs(salary::HUGEINT) * 2000000 + scaled_mid) // (2 * scaled_mid)) / 100 AS compa_ratio
FROM loaded_snapshots
LEFT JOIN zone_bands USING (job_title, employee_zone)
