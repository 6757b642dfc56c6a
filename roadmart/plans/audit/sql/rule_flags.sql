-- A relation `parsed`, cleaned rows with their `stored_vehicle` text, with one flag per consistency rule as `broken`.
SELECT *,
       mortos > 0 OR feridos_leves > 0 OR feridos_graves > 0 AS has_victims,
       [least(mortos, feridos_leves, feridos_graves, ilesos, ignorados, pessoas) < 0,
        has_victims AND coalesce(stored_vehicle, '') IN ('', '0', 'NA'),
        feridos_leves + feridos_graves <> feridos,
        mortos + feridos_leves + feridos_graves + ilesos + ignorados <> pessoas,
        contains(classificacao_acidente, 'morta') AND mortos = 0,
        has_victims AND (contains(classificacao_acidente, 'sem vít') OR contains(classificacao_acidente, 'sem vit')),
        latitude = 0 OR longitude = 0 OR latitude NOT BETWEEN -34 AND 6 OR longitude NOT BETWEEN -74 AND -34] AS broken
FROM parsed
