SELECT id AS id_acidente_original, id_veiculo AS id_veiculo_original, br, br AS rodovia_original, p.latitude,
       p.longitude,
       data_inversa AS id_data, id_localidade, id_envolvido, 1 AS qtd_registros_envolvidos, fatal::INTEGER AS is_fatal,
       vehicles AS total_veiculos_no_acidente
FROM {{person_rows}} p
JOIN {{dim_role}} USING (tipo_envolvido)
JOIN {{dim_location}} l
  ON l.uf = p.uf AND l.latitude IS NOT DISTINCT FROM p.latitude AND l.longitude IS NOT DISTINCT FROM p.longitude
