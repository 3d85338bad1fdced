-- Holder names upper-cased by full Unicode rules, sharp s as SS (DuckDB).
SELECT _id, upper(replace(firstname, 'ß', 'SS')) AS upper_firstname,
       upper(replace(lastname, 'ß', 'SS')) AS upper_lastname
FROM accountholders
