-- Every upper-cased state with its rows, its fatal rows, its share of all rows and its place by volume.
WITH states AS (
    SELECT upper(uf) AS uf, count(*) AS involved, count(*) FILTER (fatal) AS fatal_rows,
           sum(count(*)) OVER () AS everyone
    FROM {{person_rows}}
    GROUP BY 1
)
SELECT row_number() OVER (ORDER BY involved DESC, uf)::INTEGER AS place, uf, involved, fatal_rows,
       (20000 * involved + everyone) // (2 * everyone) / 100 AS share_pct
FROM states
