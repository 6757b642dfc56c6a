WITH marks AS (
    SELECT id, uf, br, round(km::VARCHAR::DECIMAL(30, 20) * 1000)::BIGINT AS metre, latitude, longitude,
           coalesce(latitude <> 0 AND latitude BETWEEN -34 AND 6 AND longitude BETWEEN -74 AND -34, false) AS located
    FROM {{cleaned_raw}}
    WHERE id IS NOT NULL AND uf IS NOT NULL AND br <> '0' AND km >= 0 AND km < 10000
)
SELECT lost.*, donor.latitude, donor.longitude, abs(donor.metre - lost.metre) AS gap_metres
FROM (SELECT DISTINCT id, uf, br, metre FROM marks WHERE NOT located) lost
LEFT JOIN (FROM marks WHERE located) donor
  ON donor.uf = lost.uf AND donor.br = lost.br AND donor.metre BETWEEN lost.metre - 5000 AND lost.metre + 5000
QUALIFY row_number() OVER (PARTITION BY lost ORDER BY gap_metres, donor.metre, donor.latitude, donor.longitude) = 1
