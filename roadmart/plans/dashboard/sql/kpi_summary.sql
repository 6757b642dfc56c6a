-- Here and elsewhere, (2000 * a + b) // (2 * b) / 10 is 100 * a / b rounded half up to one decimal, exactly.
SELECT count(DISTINCT id) AS accidents, count(DISTINCT id) FILTER (fatal) AS fatal_accidents, count(*) AS involved,
       coalesce((2000 * fatal_accidents + accidents) // nullif(2 * accidents, 0) / 10, 0) AS lethality_pct,
       replace(format('{:,}', accidents), ',', '.') AS accidents_label,
       replace(format('{:,}', involved), ',', '.') AS involved_label
FROM {{default_scope}}
