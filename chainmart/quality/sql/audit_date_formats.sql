SELECT
    table_name,
    column_name,
    CASE
        WHEN ifnull(value, '') = '' THEN 'missing'
        WHEN form IS NULL THEN 'other'
        WHEN day IS NULL THEN 'impossible'
        ELSE form
    END AS shape,
    count(*) AS row_count,
    min(day) AS first_date,
    max(day) AS last_date
FROM (
    SELECT
        *,
        to_day(value) AS day,
        CASE regexp_replace(value, '\d', '9', 'g')
            WHEN '9999-99-99' THEN 'YYYY-MM-DD'
            WHEN '9999/99/99' THEN 'YYYY/MM/DD'
            WHEN '99/99/9999' THEN 'MM/DD/YYYY'
            WHEN '9/99/9999' THEN 'M/DD/YYYY'
        END AS form
    FROM raw_cells
    WHERE ends_with(column_name, '_date')
)
GROUP BY ALL
