-- Event time, creation time, execution and settlement dates of each request (DuckDB).
SELECT DISTINCT request_id,
  strftime(requested_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS eventtime,
  strftime(requested_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS creationdate,
  strftime(CAST(requested_at AT TIME ZONE 'UTC' AS DATE) + execution_days, '%Y-%m-%d') AS requestexecutiondate,
  strftime(CAST(requested_at AT TIME ZONE 'UTC' AS DATE) + settlement_days, '%Y-%m-%d') AS settlementdate
FROM payment_requests
