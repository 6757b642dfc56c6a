-- Every feed record once, cleaned and judged.
WITH unclean AS (
    SELECT DISTINCT ON (record_id) * EXCLUDE (id, condicao_meteorologica),
           id::VARCHAR AS id, condicao_meteorologica AS condicao_metereologica
    FROM report_feed
)
FROM {{judged_rows}}
