SELECT
    product_sku, count(*) AS days, regr_slope(ln(c), ln(s)) AS elasticity, regr_intercept(ln(c), ln(s)) AS intercept
FROM (
    SELECT product_sku, performance_date, sum(spend) AS s, sum(conversions) AS c
    FROM stg_marketing_performance
    JOIN campaign_records USING (campaign_id)
    WHERE product_sku IS NOT NULL AND performance_date IS NOT NULL
    GROUP BY ALL
)
WHERE s > 0 AND c > 0
GROUP BY product_sku
HAVING count(*) >= 10 AND count(DISTINCT s) >= 2
