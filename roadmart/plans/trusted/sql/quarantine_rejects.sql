SELECT *, 'Falha critica de parsing: ID ou Data ausentes/corrompidos' AS motivo_quarentena
FROM {{clean_records}}
WHERE id IS NULL OR data_inversa IS NULL
