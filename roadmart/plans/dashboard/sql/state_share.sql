WITH states AS (
    SELECT upper(uf) AS uf, count(*) AS involved, sum(count(*)) OVER () AS everyone FROM {{default_scope}} GROUP BY 1
)
SELECT row_number() OVER (ORDER BY involved DESC, uf)::INTEGER AS place, uf, involved,
       (20000 * involved + everyone) // (2 * everyone) / 100 AS share_pct
FROM states
QUALIFY place <= 10
