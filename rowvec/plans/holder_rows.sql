-- Every holder row once, all 12 columns (DuckDB).
SELECT * FROM accountholders
