WITH days AS (
    SELECT unnest(generate_series(make_date(least(min(ano), 2021), 1, 1), make_date(greatest(max(ano), 2025), 12, 31),
                                  INTERVAL 1 DAY)) AS day
    FROM {{person_rows}}
)
SELECT day::DATE AS id_data, day AS data_completa, year(day)::INTEGER AS ano, month(day)::INTEGER AS mes,
       strftime(day, '%m/%Y') AS mes_ano, quarter(day)::INTEGER AS trimestre, dayofweek(day)::INTEGER AS dia_da_semana,
       ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado']
           [dia_da_semana + 1] AS nome_dia_semana
FROM days
