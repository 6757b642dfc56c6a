SELECT count(*) - count(parsed_date) AS invalid_dates, min(parsed_date) AS first_date, max(parsed_date) AS last_date,
       strftime(first_date, '%d/%m/%Y') AS first_label, strftime(last_date, '%d/%m/%Y') AS last_label
FROM {{raw_dates}}
