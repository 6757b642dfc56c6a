WITH series AS (FROM {{state_months}})
SELECT now.uf, now.ano, now.mes, now.accidents, prior.accidents AS prior_accidents,
       (now.accidents - prior.accidents) / nullif(prior.accidents, 0) AS change_rate,
       (SELECT sum(accidents)::BIGINT FROM series
        WHERE uf = now.uf AND ano = now.ano AND mes <= now.mes) AS year_to_date
FROM series now LEFT JOIN series prior ON prior.uf = now.uf AND prior.t = now.t - 12
