SELECT
    *,
    if(during_weeks > 0 AND before_units > 0, during_units / during_weeks / (before_units / before_weeks), NULL) AS lift
FROM (
    SELECT
        campaign_id,
        c.product_sku,
        ifnull(sum(pos_units) FILTER (week_start_date >= campaign_start_date), 0)::DOUBLE AS during_units,
        count(DISTINCT week_start_date) FILTER (week_start_date >= campaign_start_date) AS during_weeks,
        ifnull(sum(pos_units) FILTER (week_start_date < campaign_start_date), 0)::DOUBLE AS before_units,
        count(DISTINCT week_start_date) FILTER (week_start_date < campaign_start_date) AS before_weeks
    FROM campaign_records c
    LEFT JOIN stg_retail_pos p
        ON p.product_sku = c.product_sku AND week_start_date BETWEEN campaign_start_date - 56 AND campaign_end_date
    WHERE c.product_sku IS NOT NULL AND campaign_start_date <= campaign_end_date
    GROUP BY ALL
)
