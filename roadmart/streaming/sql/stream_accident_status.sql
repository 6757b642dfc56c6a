WITH reports AS (
    SELECT id, sent_at, batch_id, count(*) AS records, count(*) FILTER (fatal) AS fatal_records
    FROM {{cleaned_feed}}
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT id, count(*) OVER (PARTITION BY id) AS reports, batch_id AS last_batch_id, sent_at AS last_sent_at, records,
       fatal_records,
       fatal_records > 0
           AND first_value(fatal_records) OVER (PARTITION BY id ORDER BY sent_at, batch_id) = 0 AS turned_fatal
FROM reports
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, batch_id DESC) = 1
