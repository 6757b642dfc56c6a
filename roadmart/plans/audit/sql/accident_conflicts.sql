WITH texts AS (
    SELECT id, data_inversa::VARCHAR AS data_inversa, uf, br, classificacao_acidente, condicao_meteorologica, fase_dia,
           [latitude + 0, longitude + 0]::VARCHAR AS position
    FROM trusted_persons
), votes AS (
    SELECT id, attribute_name, count(*) AS n
    FROM texts UNPIVOT (value FOR attribute_name IN (COLUMNS(* EXCLUDE (id))))
    GROUP BY id, attribute_name, value
)
SELECT id, attribute_name, count(*) AS distinct_values, sum(n)::BIGINT AS row_count, row_count - max(n) AS odd_rows
FROM votes
GROUP BY id, attribute_name
HAVING distinct_values > 1
