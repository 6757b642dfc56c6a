WITH timed AS (
    SELECT id, fatal, 24 * dayofweek(data_inversa) + hour(try_strptime(horario, '%H:%M:%S')) AS slot
    FROM {{cleaned_raw}}
    WHERE accepted AND regexp_full_match(horario, '\d\d?:\d\d:\d\d')
)
SELECT (slot // 24)::INTEGER AS dia_da_semana, (slot % 24)::INTEGER AS hora, count(DISTINCT id) AS accidents,
       count(DISTINCT id) FILTER (fatal) AS fatal_accidents,
       coalesce((2000 * fatal_accidents + accidents) // nullif(2 * accidents, 0) / 10, 0) AS lethality_pct
FROM range(168) week (slot) LEFT JOIN timed USING (slot)
GROUP BY slot
