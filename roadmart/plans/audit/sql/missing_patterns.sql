WITH patterns AS (
    SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (is_missing), '') AS missing_columns,
           count(*) FILTER (is_missing)::INTEGER AS column_count
    FROM {{raw_values}}
    GROUP BY row_no
)
SELECT *, count(*) AS row_count, row_count / (SELECT count(*) FROM raw_persons) AS share
FROM patterns
GROUP BY missing_columns, column_count
