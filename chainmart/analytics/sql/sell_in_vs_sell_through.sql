WITH sold AS (
    SELECT retailer_id, product_sku, date_trunc('month', week_start_date)::DATE AS month, sum(pos_units) AS units_out
    FROM stg_retail_pos
    WHERE retailer_id IS NOT NULL AND product_sku IS NOT NULL AND week_start_date IS NOT NULL
    GROUP BY ALL
), shipped AS (
    SELECT
        customer_id AS retailer_id, product_sku, date_trunc('month', ship_date)::DATE AS month,
        sum(shipped_units) AS units_in
    FROM stg_sales_orders o
    SEMI JOIN sold ON sold.retailer_id = o.customer_id AND sold.product_sku = o.product_sku
    WHERE ship_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    retailer_id, product_sku, month,
    ifnull(units_in, 0)::DOUBLE AS sell_in_units,
    ifnull(units_out, 0)::DOUBLE AS sell_through_units,
    (sum(ifnull(units_in, 0) - ifnull(units_out, 0)) OVER so_far)::DOUBLE AS running_gap
FROM sold
FULL JOIN shipped USING (retailer_id, product_sku, month)
WINDOW so_far AS (PARTITION BY retailer_id, product_sku ORDER BY month)
