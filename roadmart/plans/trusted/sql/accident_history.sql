WITH reported AS (
    FROM trusted_persons
    UNION ALL BY NAME
    FROM {{cleaned_feed}} WHERE accepted AND batch_id IN (SELECT batch_id FROM {{gate_feed_batches}} WHERE published)
),
reports AS (
    SELECT id, sent_at, batch_id, count(*) AS involved,
           count(*) FILTER (lower(estado_fisico) IN ('morto', 'óbito', 'obito')) AS fatal_rows,
           list_sort(list((id_veiculo, pesid, data_inversa, uf, br, latitude, longitude, causa_acidente,
                           classificacao_acidente, condicao_meteorologica, fase_dia, sexo, estado_fisico,
                           tipo_envolvido, idade, mortos, feridos_leves, feridos_graves, ilesos, ignorados))) AS content
    FROM reported
    GROUP BY id, sent_at, batch_id
),
changes AS (
    FROM reports
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY sent_at NULLS FIRST, batch_id)
)
SELECT id, (row_number() OVER in_order)::INTEGER AS version_no, sent_at AS valid_from,
       lead(sent_at) OVER in_order AS valid_to, batch_id, involved, fatal_rows
FROM changes
WINDOW in_order AS (PARTITION BY id ORDER BY sent_at NULLS FIRST, batch_id)
