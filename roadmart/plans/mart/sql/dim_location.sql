-- The key equals Spark's for coordinates that both print without an exponent: zero, or at least 0.001 in size.
SELECT md5(uf || replace(printf('_%s_%s', ifnull((latitude + 0)::TEXT, '0'), ifnull((longitude + 0)::TEXT, '0')),
                         'nan', 'NaN')) AS id_localidade,
       uf, latitude, longitude
FROM trusted_persons
GROUP BY uf, latitude, longitude
