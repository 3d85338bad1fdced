-- Sent and received counts and base-currency sums per holder national ID (DuckDB).
WITH ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY eventid ORDER BY _id DESC) AS rn FROM payment_legs) WHERE rn = 1
),
v AS (
  SELECT accountholdernationalid, direction,
    CASE WHEN json_valid(amount) AND json_type(amount) = 'OBJECT'
         THEN TRY_CAST(json_extract(amount, '$.baseValue') AS DECIMAL(18, 2)) END AS base
  FROM ev WHERE accountholdernationalid IS NOT NULL
)
SELECT accountholdernationalid AS nationalid,
  count(*) FILTER (WHERE direction = 'outbound') AS sent_count,
  CAST(coalesce(sum(base) FILTER (WHERE direction = 'outbound'), 0) AS DECIMAL(28, 2)) AS base_sent,
  count(*) FILTER (WHERE direction = 'inbound') AS received_count,
  CAST(coalesce(sum(base) FILTER (WHERE direction = 'inbound'), 0) AS DECIMAL(28, 2)) AS base_received
FROM v GROUP BY accountholdernationalid
