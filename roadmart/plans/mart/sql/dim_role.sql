SELECT md5(tipo_envolvido) AS id_envolvido, tipo_envolvido
FROM trusted_persons
GROUP BY tipo_envolvido
