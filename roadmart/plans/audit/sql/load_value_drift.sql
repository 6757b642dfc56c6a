WITH loads AS (
    SELECT *, false AS is_new FROM trusted_persons
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM {{clean_records}} WHERE id IS NOT NULL AND data_inversa IS NOT NULL
),
texts AS (
    SELECT is_new, column_name, text FROM loads
    UNPIVOT (text FOR column_name IN (uf, br, causa_acidente, classificacao_acidente, condicao_meteorologica, fase_dia,
                                      sexo, estado_fisico, tipo_envolvido))
),
numbers AS (
    SELECT is_new, column_name, number FROM (SELECT * REPLACE (epoch(data_inversa) AS data_inversa) FROM loads)
    UNPIVOT (number FOR column_name IN (data_inversa, latitude, longitude, idade, mortos, feridos_leves,
                                        feridos_graves, ilesos, ignorados))
    WHERE NOT isnan(number)
),
counts AS (
    SELECT column_name, text, number, count(*) FILTER (NOT is_new) AS old, count(*) FILTER (is_new) AS new
    FROM (FROM texts UNION ALL BY NAME FROM numbers)
    GROUP BY ALL
),
gaps AS (
    SELECT *, old / sum(old) OVER whole - new / sum(new) OVER whole AS own,
           sum(old) OVER so_far / sum(old) OVER whole - sum(new) OVER so_far / sum(new) OVER whole AS running
    FROM counts
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY number)
)
SELECT column_name, coalesce(sum(old), 0)::BIGINT AS old_count, coalesce(sum(new), 0)::BIGINT AS new_count,
       count(*) FILTER (old = 0) AS appeared, count(*) FILTER (new = 0) AS vanished,
       if(least(old_count, new_count) > 0, if(count(text) > 0, sum(abs(own)) / 2, max(abs(running))), NULL) AS distance
FROM (SELECT column_name FROM (DESCRIBE trusted_persons) WHERE column_name NOT IN ('id', 'id_veiculo', 'pesid'))
LEFT JOIN gaps USING (column_name)
GROUP BY column_name
