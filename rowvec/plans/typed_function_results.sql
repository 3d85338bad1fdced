-- Settlement date, and converted value rounded half up and cut, of each request (DuckDB).
SELECT DISTINCT request_id,
  CAST(requested_at AT TIME ZONE 'UTC' AS DATE) + settlement_days AS settlement_date,
  CAST(round(base_value * roe, 2) AS DECIMAL(18, 2)) AS value,
  CAST(trunc(base_value * roe * 100) AS DECIMAL(36, 0)) * 0.01 AS value_cut
FROM payment_requests
