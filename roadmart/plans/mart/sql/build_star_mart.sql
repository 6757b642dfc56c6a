SELECT 'dim_calendario' AS table_name, count(*) AS row_count FROM {{dim_calendar}}
UNION ALL SELECT 'dim_localidade', count(*) FROM {{dim_location}}
UNION ALL SELECT 'dim_envolvido', count(*) FROM {{dim_role}}
UNION ALL SELECT 'fato_acidentes_veiculos', count(*) FROM trusted_persons
