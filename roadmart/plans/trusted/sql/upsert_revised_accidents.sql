WITH latest AS (
    SELECT id, id_veiculo, pesid, data_inversa, uf, br, latitude, longitude, causa_acidente, classificacao_acidente,
           condicao_meteorologica, fase_dia, sexo, estado_fisico, tipo_envolvido, idade, mortos, feridos_leves,
           feridos_graves, ilesos, ignorados, batch_id
    FROM {{cleaned_feed}}
    WHERE accepted AND batch_id IN (SELECT batch_id FROM {{gate_feed_batches}} WHERE published)
    QUALIFY rank() OVER (PARTITION BY id ORDER BY sent_at DESC, batch_id DESC) = 1
)
FROM latest
UNION ALL BY NAME
FROM trusted_persons WHERE id NOT IN (SELECT id FROM latest)
