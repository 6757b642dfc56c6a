-- The person rows whose coordinates lie in the box around Brazil.
FROM {{person_rows}}
WHERE latitude BETWEEN -34 AND 6 AND longitude BETWEEN -74 AND -34
