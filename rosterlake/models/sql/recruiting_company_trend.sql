WITH months AS (
    SELECT report_month, count(*) FILTER (is_offer_extended) AS offers_extended,
           count(*) FILTER (is_offer_accepted) AS offers_accepted,
           count(*) FILTER (is_external_hire) AS external_hires,
           (sum(time_to_fill_days) FILTER (is_external_hire))::BIGINT AS sum_time_to_fill
    FROM candidate_org_attribution WHERE report_month IS NOT NULL GROUP BY ALL
)
SELECT *,
       sum(offers_accepted) OVER twelve / nullif(sum(offers_extended) OVER twelve, 0)
           AS orgwide_ttm_offer_acceptance_rate,
       sum(sum_time_to_fill) OVER twelve / nullif(sum(external_hires) OVER twelve, 0)
           AS orgwide_ttm_avg_time_to_fill,
       sum(offers_accepted) OVER three / nullif(sum(offers_extended) OVER three, 0)
           AS orgwide_r3m_offer_acceptance_rate,
       sum(sum_time_to_fill) OVER three / nullif(sum(external_hires) OVER three, 0)
           AS orgwide_r3m_avg_time_to_fill
FROM months
WINDOW twelve AS (ORDER BY report_month ROWS 11 PRECEDING), three AS (ORDER BY report_month ROWS 2 PRECEDING)
