WITH states AS (
    SELECT uf, count(*) AS involved, sum(count(*)) OVER () AS everyone
    FROM trusted_persons GROUP BY uf ORDER BY involved DESC, uf LIMIT 10
)
SELECT 'state_share' AS section, uf AS label, involved AS amount,
       (20000 * involved + everyone) // (2 * everyone) / 100 AS measure
FROM states
UNION ALL SELECT 'mean_vehicles', * EXCLUDE (place) FROM {{mean_vehicles_by_role}}
UNION ALL SELECT 'monthly', mes_ano, accidents, NULL FROM {{monthly_series}}
