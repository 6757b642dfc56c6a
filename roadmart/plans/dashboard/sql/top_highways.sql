SELECT row_number() OVER (ORDER BY count(DISTINCT id) DESC, br)::INTEGER AS place, br,
       'BR-' || lpad(br, 3, '0') AS highway,
       array_to_string(list_sort(list(DISTINCT upper(uf))), ', ') AS states, count(DISTINCT id) AS accidents
FROM {{default_scope}}
WHERE br NOT IN ('', '0')
GROUP BY br
QUALIFY place <= 5
