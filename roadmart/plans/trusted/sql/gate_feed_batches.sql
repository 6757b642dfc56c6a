SELECT batch_id, count(*) AS rows_read, count(*) FILTER (r.accepted) AS accepted,
       count(*) FILTER (NOT r.accepted) AS quarantined, count(*) FILTER (r.accepted AND in_breach) AS violations,
       violations = 0 AS published
FROM {{cleaned_feed}} r
GROUP BY batch_id
