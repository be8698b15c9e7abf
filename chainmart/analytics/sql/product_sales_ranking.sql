-- millionths is the exact quotient, rounded half away from zero, in whole numbers.
SELECT
    product_sku, product_name, units::DOUBLE AS total_units_sold, spend::DOUBLE AS total_marketing_spend,
    if(spend > 0, units::DOUBLE / spend, NULL) AS units_per_spend,
    rank() OVER (ORDER BY units DESC) AS units_rank,
    rank() OVER (ORDER BY spend DESC) AS spend_rank,
    if(spend > 0, rank() OVER (ORDER BY millionths DESC NULLS LAST), NULL) AS efficiency_rank
FROM (
    SELECT DISTINCT
        product_sku, product_name, total_units_sold AS units, total_marketing_spend AS spend,
        CASE WHEN spend > 0 THEN
            sign(units) * ((abs(units) * 20000000000 + spend * 10000)::HUGEINT // (spend * 20000)::HUGEINT)
        END AS millionths
    FROM exact_product_totals
    WHERE product_sku IS NOT NULL
)
