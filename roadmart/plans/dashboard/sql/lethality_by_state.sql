WITH states AS (
    SELECT uf, avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) FILTER (fatal) AS fatal_rows,
           count(*) AS involved, (20000 * fatal_rows + involved) // (2 * involved) / 100 AS fatal_pct
    FROM {{default_scope}}
    GROUP BY uf
)
SELECT row_number() OVER (ORDER BY fatal_pct DESC, uf)::INTEGER AS place, *,
       (SELECT o.fatal_pct FROM {{overall_lethality}} o) AS overall_fatal_pct
FROM states
