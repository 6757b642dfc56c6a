-- The texts that the query keeps as stored travel through cleaning as one JSON array.
WITH unclean AS (
    SELECT *, to_json([id, id_veiculo, pesid, classificacao_acidente])::VARCHAR AS as_written FROM raw_persons
), parsed AS (
    SELECT *, from_json(as_written, '["VARCHAR"]') AS stored, stored[2] AS stored_vehicle
    FROM {{cleaned_rows}}
)
SELECT stored[1] AS id, stored[2] AS id_veiculo, stored[3] AS pesid, stored[4] AS classificacao_acidente,
       mortos, feridos_leves, feridos_graves, ilesos, ignorados, feridos, pessoas, latitude, longitude,
       coalesce(array_to_string(list_filter(range(1, 8), lambda rule_no: broken[rule_no]), ','), '') AS broken_rules
FROM {{rule_flags}}
