-- Change activity per holder key (DuckDB).
WITH ev AS (SELECT DISTINCT * FROM holder_changes)
SELECT key_id, count(*) AS events,
       count(*) FILTER (WHERE op = 'c') AS inserts,
       count(*) FILTER (WHERE op = 'u') AS updates,
       count(*) FILTER (WHERE op = 'd') AS deletes,
       min(commit_ts) AS first_commit, max(commit_ts) AS last_commit,
       arg_max(op, lsn) = 'd' AS is_deleted
FROM ev GROUP BY key_id
