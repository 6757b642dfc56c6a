SELECT column_name, missing, missing_pct, printf('%.2f%%', missing_pct) AS label
FROM {{missing_profile}}
WHERE missing > 0 AND column_name NOT IN ('id', 'id_veiculo', 'pesid')
ORDER BY missing DESC, column_name
LIMIT 1
