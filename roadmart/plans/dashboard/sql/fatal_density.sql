SELECT latitude, longitude, uf, count(*) AS fatal_rows
FROM {{default_scope}}
WHERE fatal AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
