-- Every transaction row with its holder's details as they stood at created_at (DuckDB).
WITH versions AS (
  SELECT _id AS k, 0::BIGINT AS seq, 'r' AS op, TIMESTAMPTZ '0001-01-01 00:00:00+00' AS since,
    nationalid, firstname, lastname, address, emailaddress, mobilephonenumber FROM accountholders
  UNION ALL
  SELECT key_id, lsn, op, commit_ts, json_extract_string(img, '$.nationalid'), json_extract_string(img, '$.firstname'),
    json_extract_string(img, '$.lastname'), json_extract_string(img, '$.address'),
    json_extract_string(img, '$.emailaddress'), json_extract_string(img, '$.mobilephonenumber')
  FROM (SELECT DISTINCT *, CASE WHEN op = 'd' THEN before ELSE after END AS img FROM holder_changes)
),
spans AS (
  SELECT *, min(since) OVER (PARTITION BY k ORDER BY seq DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until
  FROM versions
),
matched AS (
  SELECT l._id, max_by(s, s.k) AS s
  FROM payment_legs l JOIN spans s ON s.nationalid = l.accountholdernationalid
    AND s.since <= l.created_at AND (s.until IS NULL OR l.created_at < s.until) AND s.op <> 'd'
  GROUP BY l._id
)
SELECT l._id, l.accountholdernationalid, s.k AS holder_id, s.firstname, s.lastname, s.address, s.emailaddress, s.mobilephonenumber
FROM payment_legs l LEFT JOIN matched m ON m._id = l._id
