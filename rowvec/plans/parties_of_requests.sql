-- Payer and payee holders of each distinct request, both known (DuckDB).
WITH r AS (SELECT DISTINCT * FROM payment_requests),
h AS (
  SELECT nationalid, max(_id) AS _id, arg_max_null(accounts, _id) AS accounts
  FROM accountholders WHERE nationalid IS NOT NULL GROUP BY nationalid
)
SELECT r.request_id, p._id AS payer_id, q._id AS payee_id,
       p.accounts AS payer_accounts, q.accounts AS payee_accounts
FROM r JOIN h p ON r.payer_nationalid = p.nationalid
       JOIN h q ON r.payee_nationalid = q.nationalid
