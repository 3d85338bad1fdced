-- Each holder bank account with the member name of its bank code (DuckDB).
WITH parsed AS (
  SELECT _id, CASE WHEN json_valid(accounts) AND json_type(accounts) = 'OBJECT'
                   THEN json_extract(accounts, '$.bankAccounts') END AS lst
  FROM accountholders
),
unwound AS (
  SELECT _id, CAST(NULL AS INTEGER) AS pos, NULL AS tenantId FROM parsed
  WHERE lst IS NULL OR json_type(lst) <> 'ARRAY' OR json_array_length(lst) = 0
  UNION ALL
  SELECT _id, CAST(i AS INTEGER) AS pos, json_extract_string(lst, '$[' || i || '].tenantId') AS tenantId
  FROM parsed, range(CAST(json_array_length(lst) AS BIGINT)) t(i)
  WHERE json_type(lst) = 'ARRAY'
),
names AS (SELECT tenantid, arg_min(membername, memberno) AS bank_name FROM banks GROUP BY tenantid)
SELECT u._id, u.pos, u.tenantId, n.bank_name FROM unwound u LEFT JOIN names n ON u.tenantId = n.tenantid
