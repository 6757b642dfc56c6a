-- Per raw row its date as written and as read.
WITH unclean AS (SELECT data_inversa, data_inversa AS as_written FROM raw_persons)
SELECT as_written AS raw_value, data_inversa AS parsed_date
FROM {{cleaned_rows}}
