WITH series AS (
    FROM {{state_months}}
), trends AS (
    SELECT s.uf, s.ano, s.mes, s.accidents,
           CASE WHEN count(*) = 13 THEN sum(near.accidents * if(abs(near.t - s.t) = 6, 1, 2)) / 24 END AS trend,
           s.accidents / nullif(trend, 0) AS ratio
    FROM series s JOIN series near ON near.uf = s.uf AND near.t BETWEEN s.t - 6 AND s.t + 6
    GROUP BY s.uf, s.ano, s.mes, s.accidents
), seasons AS (
    SELECT uf, mes, avg(ratio) / nullif(avg(avg(ratio)) OVER (PARTITION BY uf), 0) AS seasonal
    FROM trends GROUP BY uf, mes
)
SELECT uf, ano, mes, accidents, trend, seasonal, ratio / nullif(seasonal, 0) AS remainder
FROM trends JOIN seasons USING (uf, mes)
