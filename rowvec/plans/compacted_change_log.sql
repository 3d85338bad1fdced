-- One event per key, the highest lsn, delete markers kept (DuckDB).
WITH ev AS (SELECT DISTINCT * FROM holder_changes),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY lsn DESC) AS rn FROM ev)
SELECT key_id, lsn, op, commit_ts, before, after FROM ranked WHERE rn = 1
