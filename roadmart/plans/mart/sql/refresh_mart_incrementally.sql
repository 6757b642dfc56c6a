WITH revised AS (FROM {{upsert_revised_accidents}})
SELECT year(data_inversa)::INTEGER AS ano, uf, count(DISTINCT id) AS accidents, count(*) AS involved,
       count(*) FILTER (lower(estado_fisico) IN ('morto', 'óbito', 'obito')) AS fatal_rows,
       count(DISTINCT [latitude, longitude]) AS locations, sum(vehicles)::BIGINT AS vehicle_total
FROM revised
JOIN (SELECT id, count(DISTINCT id_veiculo) AS vehicles FROM revised GROUP BY id) USING (id)
GROUP BY ALL
