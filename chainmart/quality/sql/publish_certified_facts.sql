SELECT model, broken_rules, count(*) AS row_count, ifnull(sum(amount), 0)::DOUBLE AS quantity
FROM (
    SELECT 'fact_commercial_sales', units, concat_ws(',',
        if(gross_amount < 0, 'negative_gross', NULL),
        if(source_type = 'POS' AND (units < 0 OR gross_amount < 0), 'negative_pos', NULL),
        if(product_sku IN (SELECT product_sku FROM dim_products), NULL, 'orphan_product'))
    FROM fact_commercial_sales
    UNION ALL
    SELECT 'fact_inventory_position', available_qty, concat_ws(',',
        if(on_hand_qty::DECIMAL(19,4) - allocated_qty <> available_qty, 'inventory_math', NULL),
        if(available_qty < 0, 'negative_available', NULL),
        if(on_hand_qty < 0 OR allocated_qty < 0 OR available_qty < 0, 'negative_stock', NULL),
        if(recent_units > 0
            AND 30 * available_qty::DECIMAL(28,4) NOT BETWEEN -365 * 7 * recent_units AND 730 * 7 * recent_units,
            'supply_outlier', NULL))
    FROM fact_inventory_position
    LEFT JOIN recent_units USING (product_sku)
    UNION ALL
    SELECT 'fact_shipment_fulfillment', shipped_units, concat_ws(',',
        if(tracking_number <> '', NULL, 'missing_tracking'),
        if(delivered_ts < picked_up_ts, 'negative_duration', NULL),
        if(delivered_ts > picked_up_ts + INTERVAL 30 DAYS, 'slow_fulfillment', NULL))
    FROM fact_shipment_fulfillment
    UNION ALL
    SELECT 'fact_inbound_supply', ordered_qty, concat_ws(',',
        if(received_qty > 3 * ordered_qty::DECIMAL(28,4), 'over_receipt', NULL),
        if(received_date < po_create_date, 'received_before_created', NULL))
    FROM fact_inbound_supply
    UNION ALL
    SELECT 'fact_marketing_performance', clicks, concat_ws(',',
        if((spend > 0 AND clicks = 0) OR (spend = 0 AND clicks > 0), 'click_spend_mismatch', NULL),
        if(impressions <= clicks OR clicks <= conversions OR impressions <= video_views, 'funnel_order', NULL),
        if(sign(revenue - 50 * spend::DECIMAL(28,4)) * sign(spend) = 1, 'roi_outlier', NULL))
    FROM fact_marketing_performance
) judged(model, amount, broken_rules)
GROUP BY ALL
