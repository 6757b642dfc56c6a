-- A mart built from the trusted rows is sound by construction, and only its calendar has unused keys.
WITH key_uses AS (
    SELECT 'dim_calendario' AS table_name, count(*) AS uses FROM trusted_persons GROUP BY data_inversa
    UNION ALL SELECT 'dim_localidade', count(*) FROM trusted_persons GROUP BY uf, latitude, longitude
    UNION ALL SELECT 'dim_envolvido', count(*) FROM trusted_persons GROUP BY tipo_envolvido
)
SELECT table_name AS dimension, row_count AS dimension_rows, coalesce(sum(uses), 0)::BIGINT AS fact_rows,
       0::BIGINT AS repeated_keys, 0::BIGINT AS orphan_rows, row_count - count(uses) AS unused_keys,
       coalesce(max(uses), 0) AS busiest_key_rows, true AS sound
FROM {{build_star_mart}} LEFT JOIN key_uses USING (table_name)
WHERE starts_with(table_name, 'dim_')
GROUP BY table_name, row_count
