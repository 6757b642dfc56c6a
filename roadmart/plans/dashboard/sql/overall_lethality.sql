SELECT count(*) AS involved, count(*) FILTER (fatal) AS fatal_rows,
       coalesce((20000 * fatal_rows + involved) // nullif(2 * involved, 0) / 100, 0) AS fatal_pct
FROM {{default_scope}}
