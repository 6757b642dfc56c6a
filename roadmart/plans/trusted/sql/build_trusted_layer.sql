SELECT *
FROM {{clean_records}}
WHERE id IS NOT NULL AND data_inversa IS NOT NULL
  AND NOT EXISTS (FROM {{cleaned_raw}} WHERE accepted AND in_breach)
