WITH highways AS (
    SELECT br, count(DISTINCT id) AS accidents, count(DISTINCT id) FILTER (fatal) AS fatal_accidents,
           count(DISTINCT (ano, mes)) FILTER (fatal) AS fatal_months
    FROM {{person_rows}}
    WHERE tipo_envolvido = 'pedestre' AND br NOT IN ('', '0')
    GROUP BY br
    HAVING bool_or(fatal)
)
SELECT row_number() OVER (ORDER BY fatal_accidents DESC, fatal_months DESC, br)::INTEGER AS place, *
FROM highways
