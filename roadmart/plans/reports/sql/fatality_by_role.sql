WITH roles AS (
    SELECT upper(tipo_envolvido[:1]) || lower(tipo_envolvido[2:]) AS role_name, count(*) AS involved,
           count(*) FILTER (fatal) AS fatal_rows, (20000 * fatal_rows + involved) // (2 * involved) / 100 AS fatal_pct
    FROM {{person_rows}}
    WHERE tipo_envolvido NOT IN ('nao_informado', 'testemunha')
    GROUP BY role_name
)
SELECT (row_number() OVER (ORDER BY fatal_pct, role_name))::INTEGER AS place, * FROM roles
