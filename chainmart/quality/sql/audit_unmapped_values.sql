SELECT
    *,
    (
        SELECT max(standard_value) FROM stg_taxonomy_lookup t
        WHERE t.mapping_type = c.mapping_type AND replace(ascii_lower(c.value), ' ', '') IN (
            replace(ascii_lower(raw_value), ' ', ''), replace(ascii_lower(standard_value), ' ', '')
        )
    ) AS suggestion
FROM (
    SELECT
        table_name,
        column_name,
        value,
        CASE
            WHEN column_name = 'unit_of_measure' THEN 'uom'
            WHEN column_name = 'warehouse_id' THEN 'warehouse_normalization'
            WHEN column_name IN ('country', 'region') THEN column_name
            WHEN column_name = 'channel' AND table_name = 'partners_raw' THEN 'channel'
        END AS mapping_type,
        count(*) AS row_count
    FROM raw_cells
    WHERE value <> '' AND mapping_type IS NOT NULL
    GROUP BY ALL
) c
WHERE NOT EXISTS (
    SELECT 1 FROM stg_taxonomy_lookup t WHERE t.mapping_type = c.mapping_type AND c.value IN (raw_value, standard_value)
)
