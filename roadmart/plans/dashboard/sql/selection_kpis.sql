WITH years AS (
    SELECT DISTINCT selection_id, ano FROM dashboard_selections, unnest(anos) t (ano) WHERE ano IS NOT NULL
), named AS (
    SELECT selection_id, uf FROM dashboard_selections, unnest(ufs) t (uf) WHERE uf IS NOT NULL
), narrowed AS (
    FROM named
    UNION
    SELECT selection_id, uf
    FROM dashboard_selections JOIN state_regions ON list_contains(regioes, regiao)
    WHERE selection_id NOT IN (SELECT selection_id FROM named)
), in_scope AS (
    SELECT selection_id, id, fatal
    FROM years y JOIN {{person_rows}} p USING (ano)
    WHERE selection_id NOT IN (SELECT selection_id FROM narrowed)
       OR EXISTS (FROM narrowed n WHERE n.selection_id = y.selection_id AND n.uf = p.uf)
)
SELECT selection_id, count(DISTINCT id) AS accidents, count(DISTINCT id) FILTER (fatal) AS fatal_accidents,
       count(id) AS involved,
       coalesce((2000 * fatal_accidents + accidents) // nullif(2 * accidents, 0) / 10, 0) AS lethality_pct
FROM (SELECT DISTINCT selection_id FROM years) LEFT JOIN in_scope USING (selection_id)
GROUP BY selection_id
