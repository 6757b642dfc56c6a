WITH sizes AS (
    SELECT column_name, count(*) AS n
    FROM {{raw_values}}
    WHERE column_name IN ('id', 'pesid') OR (column_name = 'id_veiculo' AND value <> '0')
    GROUP BY column_name, value
)
SELECT key_name, count(n) AS key_values, avg(n) AS avg_rows, max(n) AS max_rows
FROM (VALUES ('id'), ('id_veiculo'), ('pesid')) names (key_name) LEFT JOIN sizes ON column_name = key_name
GROUP BY key_name
