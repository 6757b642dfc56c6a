-- Every raw row, cleaned and judged.
WITH unclean AS (FROM raw_persons)
FROM {{judged_rows}}
