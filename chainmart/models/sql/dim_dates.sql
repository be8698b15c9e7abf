SELECT
    day AS date_key, day::VARCHAR AS full_date, left(day::VARCHAR, 4) AS year, strftime(day, '%m') AS month,
    strftime(day, '%W') AS week_of_year, strftime(day, '%w') AS day_of_week
FROM (
    SELECT unnest(ifnull(generate_series(first_day, last_day, INTERVAL 1 DAY), [NULL]))::DATE AS day
    FROM (SELECT min(transaction_date) AS first_day, max(transaction_date) AS last_day FROM fact_commercial_sales)
)
