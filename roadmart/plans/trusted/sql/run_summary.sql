SELECT count(*) AS rows_read, count(*) FILTER (r.accepted) AS accepted, count(*) FILTER (NOT r.accepted) AS quarantined
FROM {{cleaned_raw}} r
