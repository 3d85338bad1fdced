-- Hashed 384-value vector of each transaction profile text (DuckDB).
WITH docs AS (
  SELECT _id AS doc_id, text FROM (
SELECT _id,
  coalesce(nullif(concat_ws('. ',
    CASE WHEN transactionid <> '' THEN 'Txn time: ' || transactionid END,
    CASE WHEN eventtime <> '' THEN 'Event time: ' || eventtime END,
    CASE WHEN direction <> '' THEN 'Direction: ' || direction END,
    CASE WHEN eventtype <> '' THEN 'Event type: ' || eventtype END,
    CASE WHEN creationdate <> '' THEN 'Creation date: ' || creationdate END,
    CASE WHEN accountholdernationalid <> '' THEN 'Account holder national ID: ' || accountholdernationalid END,
    CASE WHEN accountholderaccount <> '' THEN 'Account holder account: ' || accountholderaccount END,
    CASE WHEN counterpartynationalid <> '' THEN 'Counterparty national ID: ' || counterpartynationalid END,
    CASE WHEN counterpartyaccount <> '' THEN 'Counterparty account: ' || counterpartyaccount END,
    CASE WHEN tenantid <> '' THEN 'Tenant ID: ' || tenantid END,
    CASE WHEN fromid <> '' THEN 'From ID: ' || fromid END,
    CASE WHEN accountagentid <> '' THEN 'Account agent ID: ' || accountagentid END,
    CASE WHEN fromfibranchid <> '' THEN 'From FI branch ID: ' || fromfibranchid END,
    CASE WHEN accountnumber <> '' THEN 'Account number: ' || accountnumber END,
    CASE WHEN toid <> '' THEN 'To ID: ' || toid END,
    CASE WHEN accountidcode <> '' THEN 'Account ID code: ' || accountidcode END,
    CASE WHEN counterpartyagentid <> '' THEN 'Counterparty agent ID: ' || counterpartyagentid END,
    CASE WHEN tofibranchid <> '' THEN 'To FI branch ID: ' || tofibranchid END,
    CASE WHEN counterpartynumber <> '' THEN 'Counterparty number: ' || counterpartynumber END,
    CASE WHEN counterpartyidcode <> '' THEN 'Counterparty ID code: ' || counterpartyidcode END,
    CASE WHEN amount <> '' THEN 'Amount: ' || amount END,
    CASE WHEN msgtype <> '' THEN 'Message type: ' || msgtype END,
    CASE WHEN settlementclearingsystemcode <> '' THEN 'Settlement clearing system code: ' || settlementclearingsystemcode END,
    CASE WHEN paymentclearingsystemreference <> '' THEN 'Payment clearing system reference: ' || paymentclearingsystemreference END,
    CASE WHEN requestexecutiondate <> '' THEN 'Request execution date: ' || requestexecutiondate END,
    CASE WHEN settlementdate <> '' THEN 'Settlement date: ' || settlementdate END,
    CASE WHEN destinationcountry <> '' THEN 'Destination country: ' || destinationcountry END,
    CASE WHEN localinstrument <> '' THEN 'Local instrument: ' || localinstrument END,
    CASE WHEN msgstatus <> '' THEN 'Message status: ' || msgstatus END,
    CASE WHEN paymentmethod <> '' THEN 'Payment method: ' || paymentmethod END,
    CASE WHEN settlementmethod <> '' THEN 'Settlement method: ' || settlementmethod END,
    CASE WHEN transactiontype <> '' THEN 'Transaction type: ' || transactiontype END,
    CASE WHEN verificationresult <> '' THEN 'Verification result: ' || verificationresult END,
    CASE WHEN numberoftransactions IS NOT NULL THEN 'Number of transactions: ' || CAST(numberoftransactions AS VARCHAR) END,
    CASE WHEN schemaversion IS NOT NULL THEN 'Schema version: ' || CAST(schemaversion AS VARCHAR) END,
    CASE WHEN usercode <> '' THEN 'User code: ' || usercode END
  ), ''), 'Unknown transaction profile') AS text
FROM payment_legs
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
