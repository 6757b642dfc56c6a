SELECT ano, uf, count(*) AS row_count, count(DISTINCT p) AS distinct_rows,
       count(DISTINCT (id, pesid)) FILTER (pesid <> '0') AS persons, count(*) FILTER (fatal) AS fatal_rows,
       count(DISTINCT (id, pesid)) FILTER (pesid <> '0' AND fatal) AS deaths,
       fatal_rows / nullif(deaths, 0) AS inflation, deaths / nullif(persons, 0) AS person_fatal_rate
FROM {{person_rows}} p
GROUP BY ano, uf
