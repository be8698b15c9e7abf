WITH early_weeks AS (
    SELECT DISTINCT ON (retailer_id, week_start_date, product_sku) week_start_date, pos_units
    FROM pos_week_versions
    WHERE feed_date IS NULL OR feed_date < DATE '2025-12-01'
    ORDER BY feed_date DESC NULLS LAST, raw_rank DESC
)
SELECT
    date_trunc('month', day)::DATE AS month,
    count(*) FILTER (state = 'before') AS rows_before,
    count(*) FILTER (state = 'after') AS rows_after,
    ifnull(sum(units) FILTER (state = 'before'), 0)::DOUBLE AS units_before,
    ifnull(sum(units) FILTER (state = 'after'), 0)::DOUBLE AS units_after,
    bool_or(state = 'late') AS touched
FROM (
    SELECT 'before', order_date, ordered_units FROM stg_sales_orders
    UNION ALL SELECT 'before', week_start_date, pos_units FROM early_weeks
    UNION ALL SELECT 'after', transaction_date, units FROM fact_commercial_sales
    UNION ALL SELECT 'late', week_start_date, NULL FROM pos_week_versions WHERE feed_date >= DATE '2025-12-01'
) states(state, day, units)
GROUP BY ALL
