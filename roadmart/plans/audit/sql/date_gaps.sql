WITH recorded AS (SELECT parsed_date FROM {{raw_dates}})
SELECT unnest(generate_series(min(parsed_date), max(parsed_date), INTERVAL 1 DAY))::DATE AS missing_date FROM recorded
EXCEPT
FROM recorded
