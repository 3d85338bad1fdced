-- Signed hashing vector (384 slots, unit length) of each document's text (DuckDB).
WITH toks AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(text), '[a-z0-9]+')) AS t FROM documents
), hashed AS (
  SELECT doc_id, ('0x' || substr(md5(t), 1, 8))::UBIGINT AS h FROM toks
), slots AS (
  SELECT doc_id, (h % 384)::INTEGER AS i,
         sum(CASE WHEN h >= 2147483648 THEN -1 ELSE 1 END)::DOUBLE AS v
  FROM hashed GROUP BY ALL
), norms AS (
  SELECT doc_id, sqrt(sum(v * v)) AS norm FROM slots GROUP BY doc_id
), grid AS (
  SELECT d.doc_id, r.i FROM documents d, range(384) r(i) WHERE d.text IS NOT NULL
), vectors AS (
  SELECT g.doc_id,
         list(CASE WHEN n.norm > 0 THEN coalesce(s.v, 0.0) / n.norm ELSE 0.0 END ORDER BY g.i) AS vector
  FROM grid g LEFT JOIN slots s USING (doc_id, i) LEFT JOIN norms n USING (doc_id)
  GROUP BY g.doc_id
)
SELECT d.doc_id, v.vector FROM documents d LEFT JOIN vectors v USING (doc_id)
