SELECT ano, mes, strftime(data_inversa, '%m/%Y') AS mes_ano, count(DISTINCT id) AS accidents
FROM {{person_rows}}
GROUP BY ALL
