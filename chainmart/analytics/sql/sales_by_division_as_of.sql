SELECT
    division, date_trunc('month', transaction_date)::DATE AS month, source_type, currency, count(*) AS row_count,
    ifnull(sum(units), 0)::DOUBLE AS units, ifnull(sum(gross_amount), 0) AS gross_amount
FROM (
    SELECT *, (
        SELECT division FROM hierarchy_periods h
        WHERE h.product_sku = s.product_sku
            AND s.transaction_date BETWEEN effective_start_date AND ifnull(effective_end_date, DATE '9999-12-31')
        ORDER BY effective_start_date DESC, division DESC NULLS LAST
        LIMIT 1
    ) AS division
    FROM fact_commercial_sales s
)
GROUP BY ALL
