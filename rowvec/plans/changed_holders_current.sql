-- Current state of the keys in the change log, from the log alone (DuckDB).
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
ranked AS (SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY lsn DESC) AS rn FROM decoded)
SELECT key_id, lsn, op, nationalid, firstname, lastname, dob, gender, children, address, accounts, emailaddress, mobilephonenumber, created_at FROM ranked WHERE rn = 1 AND op <> 'd'
