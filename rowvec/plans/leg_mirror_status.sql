-- Per payment: legs by direction and whether the inbound row mirrors the outbound row (DuckDB).
WITH ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY eventid ORDER BY _id DESC) AS rn FROM payment_legs) WHERE rn = 1
),
agg AS (
  SELECT transactionid,
         count(*) FILTER (WHERE direction = 'outbound') AS outbound_rows,
         count(*) FILTER (WHERE direction = 'inbound') AS inbound_rows
  FROM ev GROUP BY transactionid
),
o AS (SELECT * FROM ev WHERE direction = 'outbound'),
i AS (SELECT * FROM ev WHERE direction = 'inbound')
SELECT a.transactionid, a.outbound_rows, a.inbound_rows,
  coalesce(a.outbound_rows = 1 AND a.inbound_rows = 1 AND (
    SELECT bool_and(
      i.accountholdernationalid IS NOT DISTINCT FROM o.counterpartynationalid AND
      i.counterpartynationalid IS NOT DISTINCT FROM o.accountholdernationalid AND
      i.accountholderaccount IS NOT DISTINCT FROM o.counterpartyaccount AND
      i.counterpartyaccount IS NOT DISTINCT FROM o.accountholderaccount AND
      i.tenantid IS NOT DISTINCT FROM o.toid AND
      i.fromid IS NOT DISTINCT FROM o.toid AND
      i.toid IS NOT DISTINCT FROM o.fromid AND
      i.accountagentid IS NOT DISTINCT FROM o.counterpartyagentid AND
      i.counterpartyagentid IS NOT DISTINCT FROM o.accountagentid AND
      i.fromfibranchid IS NOT DISTINCT FROM o.tofibranchid AND
      i.tofibranchid IS NOT DISTINCT FROM o.fromfibranchid AND
      i.accountnumber IS NOT DISTINCT FROM o.counterpartynumber AND
      i.counterpartynumber IS NOT DISTINCT FROM o.accountnumber AND
      i.amount IS NOT DISTINCT FROM o.amount)
    FROM o JOIN i USING (transactionid) WHERE o.transactionid = a.transactionid), false) AS mirrored
FROM agg a
