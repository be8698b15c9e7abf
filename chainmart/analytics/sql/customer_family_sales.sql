-- Walks down from the roots, so customers on or below a loop are never reached.
WITH RECURSIVE lineage(customer_id, path) AS (
    SELECT customer_id, [customer_id]
    FROM dim_customers c
    WHERE customer_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM dim_customers owner WHERE owner.customer_id = nullif(c.parent_customer_id, '')
    )
    UNION ALL
    SELECT c.customer_id, list_append(path, c.customer_id)
    FROM lineage
    JOIN dim_customers c ON nullif(c.parent_customer_id, '') = lineage.customer_id AND c.customer_id IS NOT NULL
), own AS (
    SELECT customer_id, ifnull(sum(units), 0) AS units
    FROM dim_customers
    LEFT JOIN fact_commercial_sales USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), families AS (
    SELECT ancestor AS customer_id, sum(units) AS units
    FROM (SELECT unnest(path) AS ancestor, units FROM lineage JOIN own USING (customer_id))
    GROUP BY ALL
)
SELECT
    customer_id, path[1] AS root_customer_id, (length(path) - 1)::INT AS depth, own.units::DOUBLE AS own_units,
    families.units::DOUBLE AS family_units
FROM own
LEFT JOIN lineage USING (customer_id)
LEFT JOIN families USING (customer_id)
