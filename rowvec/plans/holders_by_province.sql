-- Current holders per province of their address (DuckDB).
WITH versions AS (
  SELECT key_id AS key, lsn, op, json_extract_string(after, '$.address') AS address FROM holder_changes
  UNION ALL SELECT _id, 0, 'r', address FROM accountholders
),
state AS (SELECT key, arg_max({'op': op, 'address': address}, lsn) AS v FROM versions GROUP BY key)
SELECT CASE WHEN json_valid(v.address) AND json_type(v.address) = 'OBJECT' THEN json_extract_string(v.address, '$.province') END AS province,
  count(*) AS holders
FROM state WHERE v.op != 'd' GROUP BY ALL
