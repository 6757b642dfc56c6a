WITH judged AS (
    SELECT *, metric_value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM {{accident_metrics}}
)
SELECT metric, least(q1, min(metric_value) FILTER (inside)) AS whisker_lo, q1, q2, q3,
       greatest(q3, max(metric_value) FILTER (inside)) AS whisker_hi, count(*) FILTER (NOT inside) AS fliers
FROM judged
GROUP BY metric, q1, q2, q3
