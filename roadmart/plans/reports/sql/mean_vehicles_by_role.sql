WITH roles AS (
    SELECT tipo_envolvido, count(*) AS involved,
           (200 * sum(vehicles) + involved) // (2 * involved) / 100 AS mean_vehicles
    FROM {{person_rows}}
    GROUP BY tipo_envolvido
)
SELECT (row_number() OVER (ORDER BY mean_vehicles DESC, tipo_envolvido))::INTEGER AS place, * FROM roles
