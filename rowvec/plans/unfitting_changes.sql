-- Events whose before image differs from the version that they replace (DuckDB).
WITH decoded AS (
  SELECT lsn, key_id, op, which, {
      '_id': json_extract_string(img, '$._id'), 'nationalid': json_extract_string(img, '$.nationalid'),
      'firstname': json_extract_string(img, '$.firstname'), 'lastname': json_extract_string(img, '$.lastname'),
      'dob': json_extract_string(img, '$.dob'), 'gender': json_extract_string(img, '$.gender'),
      'children': json_extract_string(img, '$.children'), 'address': json_extract_string(img, '$.address'),
      'accounts': json_extract_string(img, '$.accounts'), 'emailaddress': json_extract_string(img, '$.emailaddress'),
      'mobilephonenumber': json_extract_string(img, '$.mobilephonenumber'),
      'created_at': CAST(epoch_us(CAST(json_extract_string(img, '$.created_at') AS TIMESTAMPTZ)) AS VARCHAR)} AS row
  FROM (SELECT DISTINCT lsn, key_id, op, unnest(['before', 'after']) AS which, unnest([before, after]) AS img FROM holder_changes)
),
versions AS (
  SELECT b.lsn, b.key_id, b.op, b.row AS before, a.row AS after
  FROM decoded b JOIN decoded a ON a.lsn = b.lsn AND a.which = 'after' WHERE b.which = 'before'
  UNION ALL
  SELECT 0, _id, 'r', NULL, {
      '_id': CAST(_id AS VARCHAR), 'nationalid': nationalid, 'firstname': firstname, 'lastname': lastname, 'dob': dob,
      'gender': gender, 'children': CAST(children AS VARCHAR), 'address': address, 'accounts': accounts,
      'emailaddress': emailaddress, 'mobilephonenumber': mobilephonenumber, 'created_at': CAST(epoch_us(created_at) AS VARCHAR)}
  FROM accountholders
),
previous AS (
  SELECT *, coalesce(lag(op) OVER w != 'd', false) AS found, lag(after) OVER w AS old
  FROM versions WINDOW w AS (PARTITION BY key_id ORDER BY lsn)
),
compared AS (
  SELECT lsn, key_id, op, found, CASE WHEN found AND op != 'c' THEN list_filter([
      CASE WHEN before._id IS DISTINCT FROM old._id THEN '_id' END,
      CASE WHEN before.nationalid IS DISTINCT FROM old.nationalid THEN 'nationalid' END,
      CASE WHEN before.firstname IS DISTINCT FROM old.firstname THEN 'firstname' END,
      CASE WHEN before.lastname IS DISTINCT FROM old.lastname THEN 'lastname' END,
      CASE WHEN before.dob IS DISTINCT FROM old.dob THEN 'dob' END,
      CASE WHEN before.gender IS DISTINCT FROM old.gender THEN 'gender' END,
      CASE WHEN before.children IS DISTINCT FROM old.children THEN 'children' END,
      CASE WHEN before.address IS DISTINCT FROM old.address THEN 'address' END,
      CASE WHEN before.accounts IS DISTINCT FROM old.accounts THEN 'accounts' END,
      CASE WHEN before.emailaddress IS DISTINCT FROM old.emailaddress THEN 'emailaddress' END,
      CASE WHEN before.mobilephonenumber IS DISTINCT FROM old.mobilephonenumber THEN 'mobilephonenumber' END,
      CASE WHEN before.created_at IS DISTINCT FROM old.created_at THEN 'created_at' END], lambda c: c IS NOT NULL) ELSE [] END AS differs
  FROM previous WHERE op != 'r'
)
SELECT lsn, key_id, op, CASE WHEN op = 'c' THEN 'row_exists' WHEN found THEN 'row_differs' ELSE 'row_missing' END AS problem, differs
FROM compared WHERE CASE WHEN op = 'c' THEN found ELSE NOT found OR len(differs) > 0 END
