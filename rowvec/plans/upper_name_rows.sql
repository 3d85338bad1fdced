-- Holder names with their upper-cased forms, sharp s as SS (DuckDB).
SELECT _id, firstname, lastname, upper(replace(firstname, 'ß', 'SS')) AS upper_firstname,
       upper(replace(lastname, 'ß', 'SS')) AS upper_lastname
FROM accountholders
