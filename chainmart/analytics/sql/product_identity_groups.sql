WITH RECURSIVE codes AS (
    SELECT DISTINCT product_sku, nullif(alt_sku, '') AS code FROM product_records WHERE product_sku IS NOT NULL
), reachable(product_sku, other) AS (
    SELECT product_sku, product_sku FROM codes
    UNION
    SELECT next.product_sku, other
    FROM reachable
    JOIN codes here USING (product_sku)
    JOIN codes next ON next.code = here.code AND next.product_sku > other
)
SELECT *, count(*) OVER (PARTITION BY group_sku) AS group_size
FROM (SELECT product_sku, min(other) AS group_sku FROM reachable GROUP BY ALL)
