SELECT uf, count(DISTINCT id) AS total_acidentes, count(*) AS total_envolvidos_afetados
FROM trusted_persons
GROUP BY uf
