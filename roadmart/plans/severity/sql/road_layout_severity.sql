WITH listed AS (
    SELECT id, fatal, tipo_pista, coalesce(uf, 'nao_informado') AS uf,
           [lower(trim(piece, ' ' || chr(160))) FOR piece IN string_split(nullif(tracado_via, 'NA'), ';')
            IF trim(piece, ' ' || chr(160)) <> ''] AS features
    FROM (WITH unclean AS (SELECT * REPLACE (nullif(nullif(uf, ''), 'NA') AS uf) FROM raw_persons) FROM {{judged_rows}})
    WHERE accepted
), featured AS (
    SELECT *, unnest(if(len(features) > 0, features, ['nao_informado'])) AS feature FROM listed
)
SELECT uf, tipo_pista, feature, count(DISTINCT id) AS accidents, count(DISTINCT id) FILTER (fatal) AS fatal_accidents,
       (2000 * fatal_accidents + accidents) // (2 * accidents) / 10 AS lethality_pct
FROM featured
GROUP BY uf, tipo_pista, feature
