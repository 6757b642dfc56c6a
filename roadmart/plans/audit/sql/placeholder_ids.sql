WITH unclean AS (
    SELECT DISTINCT id, id AS as_written FROM raw_persons
), used AS (
    SELECT c.id, r.pesid, r.id_veiculo
    FROM raw_persons r JOIN {{cleaned_rows}} c ON r.id = c.as_written WHERE c.id IS NOT NULL
)
SELECT key_name, trim(value, ' ' || chr(160)) AS key_value, count(DISTINCT id) AS accidents, count(*) AS row_count,
       row_count / (SELECT count(*) FROM used) AS share
FROM used UNPIVOT (value FOR key_name IN (pesid, id_veiculo))
GROUP BY key_name, key_value
HAVING accidents >= 2
