SELECT
    product_sku,
    count(*) AS open_lines,
    sum(l.open_units)::DOUBLE AS open_units,
    ifnull(sum(l.open_units) FILTER (requested_ship_date < DATE '2025-12-31'), 0)::DOUBLE AS overdue_units,
    min(order_date) AS oldest_order_date,
    ifnull(stock, 0)::DOUBLE AS current_available,
    greatest(sum(l.open_units) - greatest(stock, 0), 0)::DOUBLE AS uncovered_units
FROM open_order_lines l
LEFT JOIN available_stock USING (product_sku)
WHERE product_sku IS NOT NULL
GROUP BY product_sku, stock
