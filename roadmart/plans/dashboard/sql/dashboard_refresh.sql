WITH panels (panel, row_count, total) AS (
    SELECT 'kpi_summary', count(*), sum(accidents) FROM {{kpi_summary}}
    UNION ALL SELECT 'state_share', count(*), sum(involved) FROM {{state_share}}
    UNION ALL SELECT 'accident_points', count(*), sum(accidents) FROM {{accident_points}}
    UNION ALL SELECT 'top_highways', count(*), sum(accidents) FROM {{top_highways}}
    UNION ALL SELECT 'severity_by_role', count(*), sum(involved) FROM {{severity_by_role}}
    UNION ALL SELECT 'fatal_density', count(*), sum(fatal_rows) FROM {{fatal_density}}
    UNION ALL SELECT 'top_fatal_highways', count(*), sum(fatal_rows) FROM {{top_fatal_highways}}
    UNION ALL SELECT 'lethality_by_state', count(*), sum(fatal_rows) FROM {{lethality_by_state}}
    UNION ALL SELECT 'monthly_seasonality', count(*), sum(accidents) FROM {{monthly_seasonality}}
)
SELECT panel, row_count, coalesce(total, 0)::BIGINT AS total
FROM panels
