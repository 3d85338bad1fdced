-- Each distinct holder profile text with its holder count and smallest _id (DuckDB).
WITH t AS (
  SELECT _id,
  coalesce(nullif(concat_ws('. ',
    CASE WHEN firstname <> '' THEN 'First name: ' || firstname END,
    CASE WHEN lastname <> '' THEN 'Last name: ' || lastname END,
    CASE WHEN dob <> '' THEN 'Date of birth: ' || dob END,
    CASE WHEN gender <> '' THEN 'Gender: ' || gender END,
    CASE WHEN children IS NOT NULL THEN 'Children: ' || CAST(children AS VARCHAR) END,
    CASE WHEN address <> '' THEN 'Address: ' || address END,
    CASE WHEN accounts <> '' THEN 'Accounts: ' || accounts END,
    CASE WHEN emailaddress <> '' THEN 'Email: ' || emailaddress END,
    CASE WHEN mobilephonenumber <> '' THEN 'Mobile: ' || mobilephonenumber END
  ), ''), 'Unknown account holder profile') AS text
  FROM accountholders
)
SELECT text, count(*) AS holders, min(_id) AS min_id FROM t GROUP BY text
