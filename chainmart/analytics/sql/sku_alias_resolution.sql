-- Walks back from the final codes, so aliases on or before a loop are never reached.
WITH RECURSIVE aliases AS (
    SELECT raw_value AS alias, count(DISTINCT standard_value) AS targets, max(standard_value) AS next_sku
    FROM stg_taxonomy_lookup
    WHERE mapping_type = 'sku_normalization' AND raw_value <> standard_value
    GROUP BY ALL
), resolved(alias, final_sku, hops) AS (
    SELECT alias, next_sku, 1 FROM aliases WHERE next_sku NOT IN (SELECT alias FROM aliases)
    UNION ALL
    SELECT aliases.alias, final_sku, hops + 1 FROM resolved JOIN aliases ON aliases.next_sku = resolved.alias
)
SELECT * FROM aliases LEFT JOIN resolved USING (alias)
