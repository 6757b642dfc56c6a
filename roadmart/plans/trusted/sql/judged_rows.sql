-- The cleaned rows of `unclean`, with whether each is fatal, accepted, and in breach of the data contract.
SELECT *,
       estado_fisico IN ('morto', 'óbito', 'obito') AS fatal,
       id IS NOT NULL AND data_inversa IS NOT NULL AS accepted,
       bad_state OR least(idade, mortos, feridos_leves, feridos_graves, ilesos, ignorados) < 0 AS in_breach
FROM (SELECT *, coalesce(uf, '') NOT IN {{state_codes}} AS bad_state FROM {{cleaned_rows}})
