WITH RECURSIVE visits AS (
    SELECT id, fatal, floor(latitude * 8)::INTEGER AS y, floor(longitude * 8)::INTEGER AS x FROM {{located_rows}}
), dense AS (
    SELECT y, x FROM visits GROUP BY y, x QUALIFY count(DISTINCT id) > avg(count(DISTINCT id)) OVER ()
), reachable AS (
    SELECT y, x, [y, x] AS origin FROM dense
    UNION
    SELECT d.y, d.x, origin
    FROM reachable r JOIN dense d ON d.y BETWEEN r.y - 1 AND r.y + 1 AND d.x BETWEEN r.x - 1 AND r.x + 1
), corridors AS (
    SELECT y, x, min(origin) AS name FROM reachable GROUP BY y, x
)
SELECT name[1] AS cell_y, name[2] AS cell_x, count(DISTINCT (y, x)) AS cells, count(DISTINCT id) AS accidents,
       count(DISTINCT id) FILTER (fatal) AS fatal_accidents
FROM visits JOIN corridors USING (y, x)
GROUP BY name
