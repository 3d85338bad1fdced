-- First 64 values of each stored vector, widened to double (DuckDB).
SELECT vec_id, CAST(embedding[1:64] AS DOUBLE[]) AS vector FROM embeddings
