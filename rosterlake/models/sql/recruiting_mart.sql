WITH cells AS (
    SELECT report_month, department, sub_department, job_level, candidate_source, candidate_origin,
           candidate_recruiter, candidate_hiring_manager,
           count(*) FILTER (is_hire) AS total_hires,
           count(*) FILTER (is_offer_extended) AS total_offers_extended,
           count(*) FILTER (is_offer_accepted) AS total_offers_accepted,
           count(*) FILTER (is_offer_declined) AS total_offers_declined,
           coalesce(sum(time_to_fill_days) FILTER (is_external_hire), 0)::BIGINT AS sum_time_to_fill,
           count(*) FILTER (is_external_hire) AS externals
    FROM (SELECT *, true AS on_grid FROM recruiting_grid
          UNION ALL BY NAME
          SELECT * FROM candidate_org_attribution)
    GROUP BY ALL
    HAVING bool_or(on_grid)
)
SELECT m.*, c.* EXCLUDE (report_month, externals, segment),
       c.sum_time_to_fill / nullif(externals, 0) AS avg_time_to_fill,
       (sum(total_hires) OVER twelve)::BIGINT AS ttm_total_hires,
       (sum(total_offers_extended) OVER twelve)::BIGINT AS ttm_offers_extended,
       (sum(total_offers_accepted) OVER twelve)::BIGINT AS ttm_offers_accepted,
       (sum(c.sum_time_to_fill) OVER twelve)::BIGINT AS ttm_sum_time_to_fill,
       (sum(externals) OVER twelve)::BIGINT AS ttm_external_hires_for_ttf,
       ttm_offers_accepted / nullif(ttm_offers_extended, 0) AS ttm_offer_acceptance_rate,
       ttm_sum_time_to_fill / nullif(ttm_external_hires_for_ttf, 0) AS ttm_avg_time_to_fill,
       (sum(total_hires) OVER three)::BIGINT AS r3m_total_hires,
       (sum(total_offers_extended) OVER three)::BIGINT AS r3m_offers_extended,
       (sum(total_offers_accepted) OVER three)::BIGINT AS r3m_offers_accepted,
       (sum(c.sum_time_to_fill) OVER three)::BIGINT AS r3m_sum_time_to_fill,
       (sum(externals) OVER three)::BIGINT AS r3m_external_hires_for_ttf,
       r3m_offers_accepted / nullif(r3m_offers_extended, 0) AS r3m_offer_acceptance_rate,
       r3m_sum_time_to_fill / nullif(r3m_external_hires_for_ttf, 0) AS r3m_avg_time_to_fill,
       COLUMNS('^orgwide_')
FROM (SELECT *, [department, sub_department, job_level, candidate_source, candidate_origin,
                 candidate_recruiter, candidate_hiring_manager] AS segment
      FROM cells) c
JOIN report_months m USING (report_month)
LEFT JOIN recruiting_company_trend USING (report_month)
WINDOW twelve AS (PARTITION BY segment ORDER BY c.report_month ROWS 11 PRECEDING),
       three AS (PARTITION BY segment ORDER BY c.report_month ROWS 2 PRECEDING)
