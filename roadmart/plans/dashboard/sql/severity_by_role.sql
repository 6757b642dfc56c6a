WITH labelled AS (
    SELECT upper(tipo_envolvido[:1]) || lower(tipo_envolvido[2:]) AS role_name,
           if(fatal, 'Fatal (Óbito)', 'Não Fatal (Ferido/Ileso)') AS severity,
           count(*) OVER (PARTITION BY role_name) AS in_role
    FROM {{default_scope}}
    WHERE tipo_envolvido <> 'nao_informado'
)
SELECT role_name, severity, count(*) AS involved, (2000 * involved + in_role) // (2 * in_role) / 10 AS role_pct
FROM labelled
GROUP BY role_name, severity, in_role
