SELECT column_name, state AS uf, count(*) AS row_count, count(*) FILTER (is_missing) AS missing,
       (20000 * missing + row_count) // (2 * row_count) / 100 AS missing_pct
FROM {{worst_column_values}}
GROUP BY column_name, state
