-- Per raw row its date text and state, and whether the business column with most gaps is missing in it.
SELECT column_name, raw_value, state, coalesce(value, '') IN ('', 'NA') AS is_missing
FROM (SELECT data_inversa AS raw_value, uf AS state, * FROM raw_persons)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (raw_value, state))))
WHERE column_name IN (SELECT column_name FROM {{worst_column}})
