-- Every trusted row with its year and month, whether it is fatal, and the vehicles in its accident.
SELECT *, year(data_inversa)::INTEGER AS ano, month(data_inversa)::INTEGER AS mes,
       lower(estado_fisico) IN ('morto', 'óbito', 'obito') AS fatal
FROM trusted_persons
JOIN (SELECT id, count(DISTINCT id_veiculo) AS vehicles FROM trusted_persons GROUP BY id) USING (id)
