SELECT id, id_veiculo, pesid, data_inversa, uf, br, latitude, longitude, causa_acidente, classificacao_acidente,
       condicao_meteorologica, fase_dia, sexo, estado_fisico, tipo_envolvido, idade, mortos, feridos_leves,
       feridos_graves, ilesos, ignorados
FROM {{cleaned_raw}}
