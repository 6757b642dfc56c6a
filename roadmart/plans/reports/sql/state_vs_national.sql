WITH segments (label, involved, fatal_rows) AS (
    SELECT 'Maranhão', count(*), count(*) FILTER (fatal) FROM {{person_rows}} WHERE lower(uf) = 'ma'
    UNION ALL
    SELECT 'Brasil (média nacional)', count(*), count(*) FILTER (fatal) FROM {{person_rows}}
)
SELECT *, (20000 * fatal_rows + involved) // nullif(2 * involved, 0) / 100 AS fatal_pct
FROM segments
