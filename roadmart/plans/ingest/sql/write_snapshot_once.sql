SELECT DATE '2026-01-02' AS snapshot_date, nullif(regexp_replace(COLUMNS(*), '[^\x00-\xff]', '?', 'g'), '')
FROM raw_persons
