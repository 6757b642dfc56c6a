SELECT metric, count(*) AS value_count, q1, q3, fence, count(*) FILTER (metric_value > fence + 1e-9) AS outliers
FROM {{accident_metrics}}
GROUP BY ALL
