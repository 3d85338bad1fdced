-- Payments and their total per hour, clearing system and base currency (DuckDB).
WITH ev AS (
  SELECT *, CASE WHEN json_valid(amount) AND json_type(amount) = 'OBJECT' THEN amount END AS doc
  FROM (SELECT *, row_number() OVER (PARTITION BY eventid ORDER BY _id DESC) AS rn
        FROM payment_legs WHERE direction = 'outbound') WHERE rn = 1
)
SELECT date_trunc('hour', created_at) AS hour, settlementclearingsystemcode, json_extract_string(doc, '$.baseCurrency') AS base_currency,
  count(*) AS payments, CAST(coalesce(sum(TRY_CAST(json_extract(doc, '$.baseValue') AS DECIMAL(18, 2))), 0) AS DECIMAL(28, 2)) AS base_total
FROM ev GROUP BY ALL
