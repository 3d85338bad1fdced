-- Snapshot rows at position 0 followed by every later change (DuckDB).
SELECT 'r' AS _op, 0::BIGINT AS _seq, _id, nationalid, firstname, lastname, dob, gender, children, address, accounts, emailaddress, mobilephonenumber, created_at FROM accountholders
UNION ALL
SELECT op AS _op, lsn AS _seq,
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
FROM (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS img FROM holder_changes WHERE lsn > 0)
