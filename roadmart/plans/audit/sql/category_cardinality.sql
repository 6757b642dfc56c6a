SELECT replace(column_name, 'metereologica', 'meteorologica') AS column_name, count(DISTINCT value) AS spellings,
       count(DISTINCT if(is_missing, 'nao_informado', lower(trim(value, ' ' || chr(160))))) AS categories
FROM {{raw_columns}} c LEFT JOIN {{raw_values}} USING (column_name)
WHERE c.column_name IN ('causa_acidente', 'condicao_metereologica', 'fase_dia', 'classificacao_acidente')
GROUP BY c.column_name
