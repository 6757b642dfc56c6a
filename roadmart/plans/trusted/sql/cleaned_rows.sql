-- The cleaned form of a relation `unclean`, which the caller defines with any of the raw text columns.
-- The feed's own columns and a text column `as_written` pass through untouched.
WITH padded AS (
    FROM unclean
    UNION ALL BY NAME (FROM raw_persons LIMIT 0)
    UNION ALL BY NAME (SELECT record_id, batch_id, sent_at, '' AS as_written FROM report_feed LIMIT 0)
), trimmed AS (
    SELECT COLUMNS('^(record_id|batch_id|sent_at|as_written|tracado_via)$'),
           trim(COLUMNS('^(id|id_veiculo|pesid|data_inversa|horario|uf|br)$'), ' ' || chr(160)),
           trim(COLUMNS('^(idade|mortos|feridos.*|ilesos|ignorados|pessoas)$'), ' ' || chr(160)),
           replace(trim(COLUMNS('^(km|latitude|longitude)$'), ' ' || chr(160)), ',', '.'),
           lower(trim(regexp_replace(
               coalesce(COLUMNS('^(causa|classificacao|condicao|fase|sexo|estado|tipo_envolvido|tipo_pista)'), ''),
               '^(NA)?$', 'nao_informado'), ' ' || chr(160)))
    FROM padded
), screened AS (
    SELECT * EXCLUDE (id, br, km, latitude, longitude, idade, mortos, feridos_leves, feridos_graves, ilesos, ignorados,
                      feridos, pessoas),
           regexp_extract(COLUMNS('^(id|br|km|latitude|longitude|idade|mortos|feridos.*|ilesos|ignorados|pessoas)$'),
                          '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'),
           CASE WHEN regexp_full_match(data_inversa, '\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?|\d{4}/\d\d?/\d\d?')
                THEN try_strptime(data_inversa, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y/%m/%d'])
                WHEN regexp_full_match(data_inversa, '\d\d?/\d\d?/\d{4}')
                THEN try_strptime(data_inversa, '%d/%m/%Y') END AS moment
    FROM trimmed
)
SELECT * EXCLUDE (id, id_veiculo, pesid, data_inversa, moment, uf, br, km, latitude, longitude, condicao_metereologica,
                  idade, mortos, feridos_leves, feridos_graves, ilesos, ignorados, feridos, pessoas),
       try_cast(id AS BIGINT) AS id,
       regexp_replace(coalesce(COLUMNS('^(id_veiculo|pesid)$'), ''), '^(NA)?$', '0'),
       CASE WHEN year(moment) >= 1 THEN moment::DATE END AS data_inversa,
       lower(uf) AS uf,
       coalesce(try_cast(round_even(try_cast(br AS DOUBLE), 0) AS INTEGER), 0)::VARCHAR AS br,
       list_filter([try_cast(COLUMNS('^(km|latitude|longitude)$') AS DOUBLE)], lambda x: isfinite(x))[1],
       condicao_metereologica AS condicao_meteorologica,
       coalesce(try_cast(COLUMNS('^(idade|mortos|feridos.*|ilesos|ignorados|pessoas)$') AS INTEGER), 0)::BIGINT
FROM screened
