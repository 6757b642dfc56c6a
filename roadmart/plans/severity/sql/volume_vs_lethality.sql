SELECT uf, involved, fatal_rows, fatal_rows / involved AS fatal_rate,
       fatal_rate / (SELECT nullif(count(*) FILTER (fatal), 0) / count(*) FROM {{person_rows}}) AS national_ratio,
       rank() OVER (ORDER BY involved DESC)::INTEGER AS volume_rank,
       rank() OVER (ORDER BY fatal_rate DESC)::INTEGER AS lethality_rank,
       lethality_rank <= 10 AND volume_rank > 10 AS overlooked
FROM {{state_volumes}}
