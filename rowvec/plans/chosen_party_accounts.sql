-- Bank account chosen for each party (selector mod number of accounts) (DuckDB).
WITH r AS (SELECT DISTINCT * FROM payment_requests),
h AS (
  SELECT nationalid, arg_max_null(accounts, _id) AS accounts
  FROM accountholders WHERE nationalid IS NOT NULL GROUP BY nationalid
),
p AS (
  SELECT r.request_id, r.payer_selector, r.payee_selector,
         CASE WHEN json_valid(a.accounts) AND json_type(a.accounts) = 'OBJECT'
              THEN json_extract(a.accounts, '$.bankAccounts') END AS payer_list,
         CASE WHEN json_valid(b.accounts) AND json_type(b.accounts) = 'OBJECT'
              THEN json_extract(b.accounts, '$.bankAccounts') END AS payee_list
  FROM r JOIN h a ON r.payer_nationalid = a.nationalid
         JOIN h b ON r.payee_nationalid = b.nationalid
),
e AS (
  SELECT request_id,
    CASE WHEN json_type(payer_list) = 'ARRAY' AND json_array_length(payer_list) > 0
         THEN json_extract(payer_list, '$[' || (payer_selector % json_array_length(payer_list)) || ']') END AS pa,
    CASE WHEN json_type(payee_list) = 'ARRAY' AND json_array_length(payee_list) > 0
         THEN json_extract(payee_list, '$[' || (payee_selector % json_array_length(payee_list)) || ']') END AS pe
  FROM p
)
SELECT request_id,
  json_extract_string(pa, '$.tenantId') AS payer_tenantid,
  json_extract_string(pa, '$.branchId') AS payer_branchid,
  json_extract_string(pa, '$.accountId') AS payer_accountid,
  CAST(pa AS VARCHAR) AS payer_account,
  json_extract_string(pe, '$.tenantId') AS payee_tenantid,
  json_extract_string(pe, '$.branchId') AS payee_branchid,
  json_extract_string(pe, '$.accountId') AS payee_accountid,
  CAST(pe AS VARCHAR) AS payee_account
FROM e
