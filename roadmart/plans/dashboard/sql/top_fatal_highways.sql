SELECT row_number() OVER (ORDER BY count(*) DESC, br)::INTEGER AS place, br, count(*) AS fatal_rows
FROM {{default_scope}}
WHERE fatal
GROUP BY br
QUALIFY place <= 5
