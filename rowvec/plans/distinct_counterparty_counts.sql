-- Exact number of distinct counterparties per holder national ID (DuckDB).
SELECT accountholdernationalid AS nationalid, count(DISTINCT counterpartynationalid) AS counterparties
FROM payment_legs WHERE accountholdernationalid IS NOT NULL
GROUP BY accountholdernationalid
