-- Rows of the upper-case name export: id, null upper_name, names (DuckDB).
SELECT _id AS id, CAST(NULL AS VARCHAR) AS upper_name, lastname,
       upper(replace(firstname, 'ß', 'SS')) AS upper_firstname,
       upper(replace(lastname, 'ß', 'SS')) AS upper_lastname
FROM accountholders
