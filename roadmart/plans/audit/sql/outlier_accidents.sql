SELECT id, metric, metric_value, fence
FROM {{accident_metrics}}
WHERE metric_value > fence + 1e-9
