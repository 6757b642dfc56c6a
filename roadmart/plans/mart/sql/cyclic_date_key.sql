SELECT row_number() OVER (ORDER BY id, id_veiculo, pesid) AS row_no, id, id_veiculo, pesid,
       DATE '2021-01-01' + (row_no % 1825)::INTEGER AS id_data
FROM trusted_persons
