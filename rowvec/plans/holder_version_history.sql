-- Every holder version with the log interval in which it was current (DuckDB).
WITH decoded AS (
  SELECT lsn, op, commit_ts, key_id,
    CAST(json_extract_string(img, '$._id') AS BIGINT) AS _id,
    json_extract_string(img, '$.nationalid') AS nationalid,
    json_extract_string(img, '$.firstname') AS firstname,
    json_extract_string(img, '$.lastname') AS lastname,
    json_extract_string(img, '$.dob') AS dob,
    json_extract_string(img, '$.gender') AS gender,
    CAST(json_extract_string(img, '$.children') AS INTEGER) AS children,
    json_extract_string(img, '$.address') AS address,
    json_extract_string(img, '$.accounts') AS accounts,
    json_extract_string(img, '$.emailaddress') AS emailaddress,
    json_extract_string(img, '$.mobilephonenumber') AS mobilephonenumber,
    CAST(json_extract_string(img, '$.created_at') AS TIMESTAMPTZ) AS created_at
  FROM (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS img FROM (SELECT DISTINCT * FROM holder_changes))
),
versions AS (
  SELECT _id, 0::BIGINT AS valid_from_lsn, NULL::TIMESTAMPTZ AS valid_from_ts, 'r' AS op, nationalid, firstname, lastname, dob, gender, children, address, accounts, emailaddress, mobilephonenumber, created_at FROM accountholders
  UNION ALL
  SELECT key_id AS _id, lsn, commit_ts, op, nationalid, firstname, lastname, dob, gender, children, address, accounts, emailaddress, mobilephonenumber, created_at FROM decoded
),
chained AS (
  SELECT *, lead(valid_from_lsn) OVER (PARTITION BY _id ORDER BY valid_from_lsn) AS valid_to_lsn FROM versions
)
SELECT _id, valid_from_lsn, valid_to_lsn, valid_from_ts, valid_to_lsn IS NULL AS is_current, nationalid, firstname, lastname, dob, gender, children, address, accounts, emailaddress, mobilephonenumber, created_at
FROM chained WHERE op <> 'd'
