WITH records AS (
    SELECT record_id, id, id_veiculo, pesid, data_inversa, uf, br, causa_acidente, classificacao_acidente,
           condicao_meteorologica, fase_dia, sexo, estado_fisico, tipo_envolvido, idade, mortos, feridos_leves,
           feridos_graves, ilesos, ignorados
    FROM {{cleaned_feed}}
    WHERE accepted
), verdicts AS (
    SELECT record_id,
           (COLUMNS(* EXCLUDE (record_id)) IS NULL) AS "\0 not_null",
           coalesce(uf NOT IN {{state_codes}}, false) AS "uf in_domain",
           (COLUMNS('^(idade|mortos|feridos_.*|ilesos|ignorados)$') < 0) AS "\0 at_least_zero"
    FROM records
), outcomes AS (
    -- The row without a record keeps every check in the result.
    FROM (FROM verdicts UNION ALL BY NAME SELECT NULL::BIGINT AS record_id)
    UNPIVOT INCLUDE NULLS (failed FOR name IN (COLUMNS(* EXCLUDE (record_id))))
)
SELECT split_part(name, ' ', 1) AS column_name, split_part(name, ' ', 2) AS check_name,
       count(*) FILTER (failed) AS failures, min(record_id) FILTER (failed) AS first_record_id
FROM outcomes
GROUP BY name
