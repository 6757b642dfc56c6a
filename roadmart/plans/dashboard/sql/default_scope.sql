-- The person rows that the dashboard shows before any choice is made.
FROM {{person_rows}}
WHERE ano BETWEEN 2021 AND 2025 AND uf IN (SELECT uf FROM state_regions)
