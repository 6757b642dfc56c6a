WITH delivered AS (
    SELECT record_id, count(*) AS copies, bool_or(coalesce(idade, '') IN ('', 'NA')) AS no_age
    FROM report_feed GROUP BY 1
)
SELECT date_trunc('week', sent_at)::DATE AS week_start, sum(copies)::BIGINT AS deliveries, count(*) AS records,
       count(*) FILTER (NOT accepted) AS unreadable, count(*) FILTER (bad_state) AS bad_states,
       count(*) FILTER (no_age) AS missing_ages, count(*) FILTER (data_inversa < sent_at::DATE - 30) AS slow_records,
       count(*) FILTER (data_inversa > sent_at::DATE) AS future_records
FROM {{cleaned_feed}} JOIN delivered USING (record_id)
GROUP BY week_start
