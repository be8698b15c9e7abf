SELECT
    table_name,
    column_name,
    CASE
        WHEN value IS NULL THEN 'null'
        WHEN value = '' THEN 'empty'
        WHEN rest = value THEN 'text'
        WHEN regexp_full_match(rest, '[[:space:]]*') THEN 'clean'
        ELSE 'cut'
    END AS kind,
    count(*) AS row_count,
    ifnull(sum(to_number(value)), 0)::DOUBLE AS total
FROM (
    SELECT *, regexp_replace(value, '^[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', '') AS rest
    FROM raw_cells
    WHERE regexp_matches(column_name, '_(qty|units|cost|days)$') OR column_name IN (
        'unit_price', 'store_count', 'pos_sales', 'budget', 'impressions', 'clicks', 'video_views', 'spend',
        'conversions', 'revenue'
    )
)
GROUP BY ALL
