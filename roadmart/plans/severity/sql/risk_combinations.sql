WITH RECURSIVE accepted AS (
    SELECT cleaned.id, cleaned.fatal,
           [name || '=' || lower(trim(raw[place], ' ' || chr(160)))
            FOR name, place IN ['causa_acidente', 'tipo_acidente', 'condicao_metereologica', 'fase_dia', 'tipo_pista']
            IF lower(trim(raw[place], ' ' || chr(160))) NOT IN ('', 'na')] AS stated
    FROM {{cleaned_raw}} cleaned
    POSITIONAL JOIN (
        SELECT [causa_acidente, tipo_acidente, condicao_metereologica, fase_dia, tipo_pista] AS raw FROM raw_persons
    )
    WHERE accepted
),
accidents AS (SELECT id, bool_or(fatal) AS fatal, list_distinct(flatten(list(stated))) AS own FROM accepted GROUP BY id),
exposures AS (SELECT id, fatal, unnest(own) AS condition FROM accidents),
totals AS (SELECT greatest(10, count(*) / 1000) AS least_accidents, avg(fatal::INTEGER) AS fatal_share FROM accidents),
sets AS (
    SELECT id, fatal, []::VARCHAR[] AS chosen FROM accidents
    UNION ALL
    SELECT id, sets.fatal, list_append(chosen, condition) AS longer
    FROM sets JOIN exposures USING (id)
    WHERE condition > coalesce(chosen[-1], '')
    QUALIFY count(*) OVER (PARTITION BY longer) >= (SELECT least_accidents FROM totals)
)
SELECT array_to_string(chosen, ' & ') AS conditions, len(chosen)::INTEGER AS condition_count, count(*) AS accidents,
       count(*) FILTER (fatal) AS fatal_accidents,
       fatal_accidents / count(*) / (SELECT nullif(fatal_share, 0) FROM totals) AS lift
FROM sets
WHERE len(chosen) > 0
GROUP BY chosen
