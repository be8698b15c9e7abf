SELECT
    model,
    CASE left(model, 3) WHEN 'stg' THEN 'staging' WHEN 'dim' THEN 'dimension' ELSE 'operational' END AS layer,
    row_count,
    count(*) AS checks_run,
    count(*) FILTER (violations > 0) AS checks_warned
FROM model_sizes
JOIN run_all_checks USING (model)
GROUP BY ALL
