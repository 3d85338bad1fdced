-- The change log with redelivered copies removed (DuckDB).
SELECT DISTINCT lsn, op, commit_ts, key_id, before, after FROM holder_changes
