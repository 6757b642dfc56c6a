SELECT id AS id_acidente_original, id_veiculo AS id_veiculo_original, data_inversa AS id_data, ano, mes,
       quarter(data_inversa)::INTEGER AS trimestre, dayofweek(data_inversa)::INTEGER AS dia_da_semana, br, uf, latitude,
       longitude, tipo_envolvido, fatal::INTEGER AS is_fatal, vehicles AS total_veiculos_no_acidente
FROM {{person_rows}}
