-- One row per raw row and column, with the value and whether it is missing.
SELECT *, coalesce(value, '') IN ('', 'NA') AS is_missing
FROM (SELECT row_number() OVER () AS row_no, * FROM raw_persons)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
