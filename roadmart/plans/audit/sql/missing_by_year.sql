SELECT column_name, year(parsed_date)::INTEGER AS ano, count(*) AS row_count, count(*) FILTER (is_missing) AS missing,
       (20000 * missing + row_count) // (2 * row_count) / 100 AS missing_pct
FROM {{worst_column_values}} LEFT JOIN (SELECT DISTINCT * FROM {{raw_dates}}) USING (raw_value)
GROUP BY column_name, ano
