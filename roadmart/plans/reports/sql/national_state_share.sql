SELECT place, uf, involved, share_pct
FROM {{state_volumes}}
WHERE place <= 10
