WITH unclean AS (
    SELECT id AS as_written, mortos, feridos_graves, feridos_leves FROM raw_persons
), victims AS (
    SELECT as_written, sum(mortos)::BIGINT AS deaths, sum(feridos_graves)::BIGINT AS serious,
           sum(feridos_leves)::BIGINT AS slight
    FROM {{cleaned_rows}}
    GROUP BY 1
), sizes AS (
    SELECT id, count(DISTINCT pesid) AS people, count(DISTINCT id_veiculo) AS vehicles FROM raw_persons GROUP BY id
)
SELECT id, people, vehicles, deaths, serious, slight,
       CASE WHEN slight > 0 THEN deaths / slight END AS deaths_per_slight,
       CASE WHEN serious > 0 THEN deaths / serious END AS deaths_per_serious,
       CASE WHEN slight > 0 THEN serious / slight END AS serious_per_slight
FROM sizes JOIN victims ON id IS NOT DISTINCT FROM as_written
