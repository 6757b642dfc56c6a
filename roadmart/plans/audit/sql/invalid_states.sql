SELECT uf AS raw_value, count(*) AS row_count, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM raw_persons
WHERE upper(trim(uf, ' ' || chr(160))) NOT IN (SELECT upper(uf) FROM {{state_codes}})
GROUP BY uf
