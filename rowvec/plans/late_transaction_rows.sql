-- Transaction rows more than 15 s behind the largest earlier created_at in _id order (DuckDB).
WITH s AS (
  SELECT _id, created_at,
         max(created_at) OVER (ORDER BY _id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM payment_legs
)
SELECT _id, created_at, max_seen,
       CAST(floor((epoch_us(max_seen) - epoch_us(created_at)) / 1000) AS BIGINT) AS lag_ms
FROM s WHERE max_seen IS NOT NULL AND epoch_us(max_seen) - epoch_us(created_at) > 15000000
