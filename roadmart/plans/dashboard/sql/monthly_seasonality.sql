SELECT ano::VARCHAR AS ano, mes,
       ['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'][mes] AS nome_mes,
       count(DISTINCT id) AS accidents
FROM {{default_scope}}
GROUP BY ALL
