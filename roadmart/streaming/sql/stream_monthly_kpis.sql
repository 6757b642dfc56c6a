SELECT uf, strftime(data_inversa, '%Y-%m') AS year_month, count(*) AS records, count(DISTINCT id) AS accidents,
       count(DISTINCT id) FILTER (fatal) AS fatal_accidents,
       (2000 * fatal_accidents + accidents) // (2 * accidents) / 10 AS lethality_pct
FROM {{cleaned_feed}}
WHERE accepted AND NOT bad_state
GROUP BY uf, year_month
