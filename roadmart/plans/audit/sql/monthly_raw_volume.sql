SELECT strftime(parsed_date, '%Y-%m') AS year_month, count(*) AS row_count
FROM {{raw_dates}}
WHERE parsed_date IS NOT NULL
GROUP BY year_month
