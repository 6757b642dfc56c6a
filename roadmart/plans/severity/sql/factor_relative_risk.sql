WITH outcomes AS (
    SELECT id, bool_or(fatal) AS fatal FROM {{person_rows}} GROUP BY id
), exposures AS (
    SELECT DISTINCT id, factor, factor_value
    FROM trusted_persons UNPIVOT (factor_value FOR factor IN (condicao_meteorologica, fase_dia, causa_acidente))
), cells AS (
    SELECT factor, factor_value, count(*) FILTER (fatal)::DOUBLE AS a, count(*) FILTER (NOT fatal)::DOUBLE AS b,
           (SELECT count(*) FROM outcomes WHERE fatal) - a AS c,
           (SELECT count(*) FROM outcomes WHERE NOT fatal) - b AS d
    FROM exposures JOIN outcomes USING (id)
    GROUP BY factor, factor_value
)
SELECT factor, factor_value, (a + b)::BIGINT AS accidents, a::BIGINT AS fatal_accidents,
       (a / (a + b)) / (nullif(c, 0) / (c + d)) AS relative_risk,
       (a + b + c + d) * (a * d - b * c) ** 2 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_square
FROM cells
