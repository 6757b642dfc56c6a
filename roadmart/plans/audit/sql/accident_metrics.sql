-- Each defined size and severity ratio of each accident, beside the quartiles of that metric.
SELECT *, quantile_cont(metric_value, 0.25) OVER peers AS q1, quantile_cont(metric_value, 0.5) OVER peers AS q2,
       quantile_cont(metric_value, 0.75) OVER peers AS q3, q3 + 3 * (q3 - q1) AS fence
FROM (SELECT id, COLUMNS('people|vehicles|_per_')::DOUBLE FROM {{accident_rollup}})
UNPIVOT (metric_value FOR metric IN (COLUMNS(* EXCLUDE (id))))
WINDOW peers AS (PARTITION BY metric)
