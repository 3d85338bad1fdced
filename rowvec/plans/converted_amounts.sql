-- Converted value of each distinct request, rounded half up to 2 places (DuckDB).
SELECT DISTINCT request_id, base_currency, base_value, roe, currency,
       CAST(round(base_value * roe, 2) AS DECIMAL(18, 2)) AS value
FROM payment_requests
