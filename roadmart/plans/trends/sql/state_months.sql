-- Each state's accidents in each of the sixty months, zeros included.
WITH period AS (
    FROM {{person_rows}} WHERE ano BETWEEN 2021 AND 2025
), months AS (
    SELECT uf, (2021 + t // 12)::INTEGER AS ano, (t % 12 + 1)::INTEGER AS mes, t
    FROM (SELECT uf, unnest(range(60)) AS t FROM period GROUP BY uf)
)
SELECT uf, ano, mes, t, count(DISTINCT id) AS accidents
FROM months LEFT JOIN period USING (uf, ano, mes)
GROUP BY ALL
