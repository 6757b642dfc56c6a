-- The raw columns and their positions from 1.
SELECT column_name, row_number() OVER ()::INTEGER AS position
FROM (DESCRIBE raw_persons)
