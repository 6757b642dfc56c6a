WITH zoomed AS (
    SELECT latitude, longitude, unnest([1, 8, 64]) AS cells_per_degree FROM {{located_rows}} WHERE fatal
), spread AS (
    SELECT *, unnest([-1, -1, -1, 0, 0, 0, 1, 1, 1]) AS dy, unnest([-1, 0, 1, -1, 0, 1, -1, 0, 1]) AS dx,
           unnest([1, 2, 1, 2, 4, 2, 1, 2, 1]) AS weight
    FROM zoomed
)
SELECT cells_per_degree, floor(latitude * cells_per_degree)::INTEGER + dy AS cell_y,
       floor(longitude * cells_per_degree)::INTEGER + dx AS cell_x,
       count(*) FILTER (weight = 4) AS fatal_rows, sum(weight) / 16 AS heat
FROM spread
GROUP BY ALL
