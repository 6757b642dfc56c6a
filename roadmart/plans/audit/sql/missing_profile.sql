WITH counts AS (
    SELECT column_name, count(*) FILTER (is_missing) AS missing, count(row_no) AS n
    FROM {{raw_columns}} LEFT JOIN {{raw_values}} USING (column_name)
    GROUP BY column_name
)
SELECT row_number() OVER (ORDER BY missing DESC, column_name)::INTEGER AS place, column_name, missing,
       (20000 * missing + n) // nullif(2 * n, 0) / 100 AS missing_pct
FROM counts
