SELECT latitude, longitude, upper(uf) AS uf, br, 'BR-' || lpad(br, 3, '0') AS highway, count(DISTINCT id) AS accidents
FROM {{default_scope}}
WHERE latitude <> 0 AND longitude <> 0
GROUP BY ALL
