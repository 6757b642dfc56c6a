WITH stretches AS (
    SELECT uf, br, (floor(km / 10) * 10)::INTEGER AS km_from, count(DISTINCT id) AS accidents,
           count(DISTINCT id) FILTER (fatal) AS fatal_accidents
    FROM {{cleaned_raw}}
    WHERE accepted AND uf IS NOT NULL AND br <> '0' AND km >= 0 AND km < 10000
    GROUP BY ALL
)
SELECT uf,
       row_number() OVER (PARTITION BY uf ORDER BY fatal_accidents DESC, accidents DESC, br, km_from)::INTEGER AS place,
       br, km_from, accidents, fatal_accidents
FROM stretches
QUALIFY place <= 10
