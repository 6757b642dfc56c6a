WITH voted AS (
    SELECT *, count(*) OVER (PARTITION BY id, data_inversa) AS date_votes,
           count(*) OVER (PARTITION BY id, uf) AS uf_votes,
           count(*) OVER (PARTITION BY id, br) AS br_votes
    FROM {{person_rows}}
)
SELECT id,
       first(data_inversa ORDER BY date_votes DESC, data_inversa) AS data_inversa,
       first(uf ORDER BY uf_votes DESC, uf) AS uf,
       first(br ORDER BY br_votes DESC, br) AS br,
       count(DISTINCT pesid) FILTER (pesid <> '0') AS people,
       count(DISTINCT id_veiculo) FILTER (id_veiculo <> '0') AS vehicles,
       count(DISTINCT pesid) FILTER (pesid <> '0' AND fatal) AS deaths,
       count(DISTINCT causa_acidente) FILTER (causa_acidente <> 'nao_informado') AS causes,
       count(*) AS source_rows
FROM voted
GROUP BY id
