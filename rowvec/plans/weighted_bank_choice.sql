-- Weight-proportional bank of each distinct request by MD5 slot (DuckDB).
WITH b AS (
  SELECT memberno, tenantid,
         sum(weight) OVER (ORDER BY memberno ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - weight AS lo,
         sum(weight) OVER (ORDER BY memberno ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi,
         sum(weight) OVER () AS total
  FROM banks
),
r AS (
  SELECT DISTINCT request_id, ('0x' || substr(md5(CAST(request_id AS VARCHAR)), 1, 8))::UBIGINT AS h
  FROM payment_requests
)
SELECT r.request_id, b.memberno, b.tenantid
FROM r JOIN b ON (r.h % b.total) >= b.lo AND (r.h % b.total) < b.hi
