SELECT 'volume' AS section, uf AS label, involved, fatal_rows, share_pct AS pct FROM {{state_volumes}} WHERE place <= 10
UNION ALL SELECT 'lethality', * FROM {{state_vs_national}}
UNION ALL SELECT 'role', * EXCLUDE (place) FROM {{fatality_by_role}}
