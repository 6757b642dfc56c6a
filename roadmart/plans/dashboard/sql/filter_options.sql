WITH options (filter_name, option_value) AS (
    SELECT 'ano', printf('%04d', ano) FROM {{dim_calendar}}
    UNION SELECT 'regiao', regiao FROM state_regions
    UNION SELECT 'uf', uf
    FROM trusted_persons WHERE uf IN (SELECT uf FROM state_regions) OR NOT EXISTS (FROM state_regions)
)
SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY option_value)::INTEGER AS place
FROM options
