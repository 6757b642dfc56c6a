-- Each distinct value is put through the cleaning of an id, a kilometre and a date to see which it survives.
WITH unclean AS (
    SELECT DISTINCT value AS as_written, value AS id, value AS km, value AS data_inversa
    FROM {{raw_values}} WHERE NOT is_missing
), fits AS (
    SELECT column_name, count(*) AS n, count(*) FILTER (id = km) AS whole, count(km) AS numbers,
           count(data_inversa) AS dates
    FROM {{raw_values}} JOIN {{cleaned_rows}} ON value = as_written
    GROUP BY column_name
)
SELECT column_name, position, coalesce(n, 0) AS present,
       CASE WHEN 100 * whole >= 99 * n THEN 'bigint' WHEN 100 * numbers >= 99 * n THEN 'double'
            WHEN 100 * dates >= 99 * n THEN 'date' ELSE 'string' END AS column_type,
       CASE column_type WHEN 'bigint' THEN n - whole WHEN 'double' THEN n - numbers WHEN 'date' THEN n - dates
            ELSE 0 END AS misfits
FROM {{raw_columns}} LEFT JOIN fits USING (column_name)
