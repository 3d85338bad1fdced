-- Requests whose payer or payee, or their bank account, is missing (DuckDB).
WITH r AS (SELECT DISTINCT request_id, payer_nationalid, payee_nationalid FROM payment_requests),
h AS (
  SELECT nationalid, arg_max_null(accounts, _id) AS accounts
  FROM accountholders WHERE nationalid IS NOT NULL GROUP BY nationalid
),
ha AS (
  SELECT nationalid,
    coalesce(CASE WHEN json_valid(accounts) AND json_type(accounts) = 'OBJECT'
                   AND json_type(accounts, '$.bankAccounts') = 'ARRAY'
              THEN json_array_length(accounts, '$.bankAccounts') > 0 END, false) AS has_account
  FROM h
),
j AS (
  SELECT r.request_id, p.nationalid IS NOT NULL AS payer_found, p.has_account AS payer_has,
         q.nationalid IS NOT NULL AS payee_found, q.has_account AS payee_has
  FROM r LEFT JOIN ha p ON r.payer_nationalid = p.nationalid
         LEFT JOIN ha q ON r.payee_nationalid = q.nationalid
)
SELECT request_id, 'payer_missing' AS reason FROM j WHERE NOT payer_found
UNION ALL SELECT request_id, 'payer_no_account' FROM j WHERE payer_found AND NOT payer_has
UNION ALL SELECT request_id, 'payee_missing' FROM j WHERE NOT payee_found
UNION ALL SELECT request_id, 'payee_no_account' FROM j WHERE payee_found AND NOT payee_has
