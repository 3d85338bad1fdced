-- The five holders with the smallest _id, names upper-cased (DuckDB).
SELECT _id, firstname, lastname, upper(replace(firstname, 'ß', 'SS')) AS upper_firstname,
       upper(replace(lastname, 'ß', 'SS')) AS upper_lastname
FROM accountholders ORDER BY _id LIMIT 5
