SELECT
    campaign_id,
    performance_date,
    spent::DOUBLE AS daily_spend,
    so_far::DOUBLE AS running_spend,
    budget,
    CASE
        WHEN NOT ifnull(campaign_start_date <= campaign_end_date, false) THEN NULL
        WHEN performance_date < campaign_start_date THEN 0
        WHEN performance_date > campaign_end_date THEN budget::DOUBLE
        ELSE budget::DOUBLE * (performance_date - campaign_start_date + 1)
            / (campaign_end_date - campaign_start_date + 1)
    END AS planned_spend,
    budget > 0 AND so_far > budget AS over_budget
FROM (
    SELECT
        campaign_id, performance_date, ifnull(sum(spend), 0) AS spent,
        sum(spent) OVER (PARTITION BY campaign_id ORDER BY performance_date) AS so_far
    FROM stg_marketing_performance
    WHERE performance_date IS NOT NULL
    GROUP BY campaign_id, performance_date
)
JOIN campaign_records USING (campaign_id)
