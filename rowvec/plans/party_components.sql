-- Smallest national ID of each node's payment-connected component (DuckDB, recursive).
WITH RECURSIVE edges AS (
  SELECT accountholdernationalid AS a, counterpartynationalid AS b FROM payment_legs
  WHERE accountholdernationalid IS NOT NULL AND counterpartynationalid IS NOT NULL
  UNION SELECT counterpartynationalid, accountholdernationalid FROM payment_legs
  WHERE accountholdernationalid IS NOT NULL AND counterpartynationalid IS NOT NULL
),
nodes AS (
  SELECT accountholdernationalid AS id FROM payment_legs WHERE accountholdernationalid IS NOT NULL
  UNION SELECT counterpartynationalid FROM payment_legs WHERE counterpartynationalid IS NOT NULL
),
reach(id, r) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT reach.id, edges.b FROM reach JOIN edges ON reach.r = edges.a
)
SELECT id AS nationalid, min(r) AS component FROM reach GROUP BY id
