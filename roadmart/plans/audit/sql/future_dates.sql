SELECT raw_value, parsed_date, count(*) AS row_count, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM {{raw_dates}}
WHERE parsed_date > DATE '2026-01-01'
GROUP BY raw_value, parsed_date
