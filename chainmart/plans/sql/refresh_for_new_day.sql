WITH days(as_of) AS (
    VALUES (DATE '2025-11-30'), (DATE '2025-12-31'), (DATE '2026-01-20'), (DATE '2026-03-01')
), sold AS (
    SELECT as_of, product_sku, sum(units) AS units
    FROM fact_commercial_sales
    JOIN days ON transaction_date >= as_of - 30
    GROUP BY ALL
), positions AS (
    SELECT
        as_of, product_sku, ifnull(units, 0)::DOUBLE / 30 AS rate,
        if(rate > 0, available_qty::DOUBLE / rate / 7, NULL) AS weeks,
        units > 0 AND 30 * available_qty::DECIMAL(28,4) NOT BETWEEN -365 * 7 * units AND 730 * 7 * units AS implausible
    FROM (SELECT * FROM stg_inventory_snapshots, days)
    LEFT JOIN sold USING (as_of, product_sku)
)
SELECT
    as_of, product_sku, count(*) AS positions, rate AS avg_daily_sales, min(weeks) AS min_weeks_of_supply,
    max(weeks) AS max_weeks_of_supply, count(*) FILTER (implausible) AS supply_outliers
FROM positions
GROUP BY ALL
