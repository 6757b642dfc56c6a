-- Codes of the 26 states and the Federal District.
SELECT unnest(string_split('ac al am ap ba ce df es go ma mg ms mt pa pb pe pi pr rj rn ro rr rs sc se sp to', ' '))
           AS uf
