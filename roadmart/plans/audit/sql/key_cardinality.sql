SELECT count(*) AS row_count, count(DISTINCT id) AS accidents, count(DISTINCT id_veiculo) AS vehicles
FROM raw_persons
