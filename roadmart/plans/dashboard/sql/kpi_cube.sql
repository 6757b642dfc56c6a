WITH placed AS (
    SELECT id, fatal, data_inversa, unnest(['country', 'region', 'state']) AS area_level,
           unnest(['all', coalesce(regiao, 'sem_regiao'), uf]) AS area
    FROM {{person_rows}} LEFT JOIN state_regions USING (uf)
), timed AS (
    SELECT *,
           unnest(['all', strftime(data_inversa, '%Y'),
                   strftime(data_inversa, '%Y-Q') || quarter(data_inversa)]) AS period
    FROM placed
)
SELECT period, area_level, area, count(DISTINCT id) AS accidents, count(DISTINCT id) FILTER (fatal) AS fatal_accidents,
       count(*) AS involved, (2000 * fatal_accidents + accidents) // (2 * accidents) / 10 AS lethality_pct
FROM timed
GROUP BY period, area_level, area
