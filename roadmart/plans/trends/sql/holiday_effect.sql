WITH persons AS (
    FROM {{person_rows}}
), days AS (
    SELECT DISTINCT unnest(generate_series(make_date(year(first_date), 1, 1), make_date(year(first_date), 12, 31),
                                           INTERVAL 1 DAY))::DATE AS day
    FROM holiday_periods
), ordinary AS (
    SELECT year(day) AS year, count(DISTINCT id) / count(DISTINCT day) AS ordinary_per_day
    FROM days LEFT JOIN persons ON data_inversa = day
    WHERE NOT EXISTS (FROM holiday_periods WHERE day BETWEEN first_date AND last_date)
    GROUP BY 1
)
SELECT holiday_id, greatest(last_date - first_date + 1, 0)::INTEGER AS day_count, count(DISTINCT id) AS accidents,
       count(DISTINCT id) FILTER (fatal) AS fatal_accidents, accidents / nullif(day_count, 0) AS per_day,
       ordinary_per_day, per_day / nullif(ordinary_per_day, 0) AS uplift
FROM holiday_periods
LEFT JOIN persons ON data_inversa BETWEEN first_date AND last_date
LEFT JOIN ordinary ON year = year(first_date)
GROUP BY holiday_id, first_date, last_date, ordinary_per_day
