-- Hashed 384-value vector of each holder profile text (DuckDB).
WITH docs AS (
  SELECT _id AS doc_id, text FROM (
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
),
toks AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(text), '[a-z0-9]+')) AS t FROM docs
), hashed AS (
  SELECT doc_id, ('0x' || substr(md5(t), 1, 8))::UBIGINT AS h FROM toks
), slots AS (
  SELECT doc_id, (h % 384)::INTEGER AS i,
         sum(CASE WHEN h >= 2147483648 THEN -1 ELSE 1 END)::DOUBLE AS v
  FROM hashed GROUP BY ALL
), norms AS (
  SELECT doc_id, sqrt(sum(v * v)) AS norm FROM slots GROUP BY doc_id
), grid AS (
  SELECT d.doc_id, r.i FROM docs d, range(384) r(i) WHERE d.text IS NOT NULL
), vectors AS (
  SELECT g.doc_id,
         list(CASE WHEN n.norm > 0 THEN coalesce(s.v, 0.0) / n.norm ELSE 0.0 END ORDER BY g.i) AS vector
  FROM grid g LEFT JOIN slots s USING (doc_id, i) LEFT JOIN norms n USING (doc_id)
  GROUP BY g.doc_id
)
SELECT d.doc_id AS _id, v.vector AS embedding_vector FROM docs d LEFT JOIN vectors v USING (doc_id)
