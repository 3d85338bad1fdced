-- Payments, their total and first and last time per payer, payee and base currency (DuckDB).
WITH ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY eventid ORDER BY _id DESC) AS rn
                 FROM payment_legs WHERE direction = 'outbound') WHERE rn = 1
),
v AS (
  SELECT accountholdernationalid AS payer, counterpartynationalid AS payee, created_at,
    CASE WHEN json_valid(amount) AND json_type(amount) = 'OBJECT' THEN amount END AS amount
  FROM ev WHERE accountholdernationalid IS NOT NULL AND counterpartynationalid IS NOT NULL
)
SELECT payer, payee, json_extract_string(amount, '$.baseCurrency') AS base_currency, count(*) AS payments,
  CAST(coalesce(sum(TRY_CAST(json_extract(amount, '$.baseValue') AS DECIMAL(18, 2))), 0) AS DECIMAL(28, 2)) AS base_total,
  min(created_at) AS first_payment, max(created_at) AS last_payment
FROM v GROUP BY ALL
