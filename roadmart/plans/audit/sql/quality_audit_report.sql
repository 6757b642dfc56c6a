SELECT sizes.*,
       (SELECT column_name FROM {{worst_column}}) AS worst_column,
       coalesce((SELECT missing FROM {{worst_column}}), 0) AS worst_missing,
       (SELECT count(*) FROM {{broken_rules}} WHERE list_contains(broken, true)) AS inconsistent_rows,
       (SELECT coalesce(max(total_rows), 0) FROM {{invalid_states}}) AS invalid_state_rows,
       coverage.* EXCLUDE (first_label, last_label),
       (SELECT coalesce(max(total_rows), 0) FROM {{future_dates}}) AS future_rows,
       (SELECT count(*) FROM {{date_gaps}}) AS gap_days
FROM {{key_cardinality}} sizes POSITIONAL JOIN {{date_coverage}} coverage
