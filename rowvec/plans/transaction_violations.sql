-- Transaction rows breaking required-field, length or unique-key rules (DuckDB).
WITH rules AS (
  SELECT _id, list_filter([
      CASE WHEN _id IS NULL THEN 'not_null:_id' END,
      CASE WHEN eventid IS NULL THEN 'not_null:eventid' END,
      CASE WHEN transactionid IS NULL THEN 'not_null:transactionid' END,
      CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
      CASE WHEN length(eventid) > 36 THEN 'length:eventid' END,
      CASE WHEN length(transactionid) > 36 THEN 'length:transactionid' END,
      CASE WHEN length(eventtime) > 30 THEN 'length:eventtime' END,
      CASE WHEN length(direction) > 8 THEN 'length:direction' END,
      CASE WHEN length(eventtype) > 10 THEN 'length:eventtype' END,
      CASE WHEN length(creationdate) > 20 THEN 'length:creationdate' END,
      CASE WHEN length(accountholdernationalid) > 16 THEN 'length:accountholdernationalid' END,
      CASE WHEN length(counterpartynationalid) > 16 THEN 'length:counterpartynationalid' END,
      CASE WHEN length(tenantid) > 8 THEN 'length:tenantid' END,
      CASE WHEN length(fromid) > 8 THEN 'length:fromid' END,
      CASE WHEN length(accountagentid) > 8 THEN 'length:accountagentid' END,
      CASE WHEN length(fromfibranchid) > 6 THEN 'length:fromfibranchid' END,
      CASE WHEN length(accountnumber) > 16 THEN 'length:accountnumber' END,
      CASE WHEN length(toid) > 8 THEN 'length:toid' END,
      CASE WHEN length(accountidcode) > 5 THEN 'length:accountidcode' END,
      CASE WHEN length(counterpartyagentid) > 8 THEN 'length:counterpartyagentid' END,
      CASE WHEN length(tofibranchid) > 6 THEN 'length:tofibranchid' END,
      CASE WHEN length(counterpartynumber) > 16 THEN 'length:counterpartynumber' END,
      CASE WHEN length(counterpartyidcode) > 5 THEN 'length:counterpartyidcode' END,
      CASE WHEN length(msgtype) > 6 THEN 'length:msgtype' END,
      CASE WHEN length(settlementclearingsystemcode) > 5 THEN 'length:settlementclearingsystemcode' END,
      CASE WHEN length(paymentclearingsystemreference) > 12 THEN 'length:paymentclearingsystemreference' END,
      CASE WHEN length(requestexecutiondate) > 10 THEN 'length:requestexecutiondate' END,
      CASE WHEN length(settlementdate) > 10 THEN 'length:settlementdate' END,
      CASE WHEN length(destinationcountry) > 30 THEN 'length:destinationcountry' END,
      CASE WHEN length(localinstrument) > 2 THEN 'length:localinstrument' END,
      CASE WHEN length(msgstatus) > 12 THEN 'length:msgstatus' END,
      CASE WHEN length(paymentmethod) > 4 THEN 'length:paymentmethod' END,
      CASE WHEN length(settlementmethod) > 4 THEN 'length:settlementmethod' END,
      CASE WHEN length(transactiontype) > 2 THEN 'length:transactiontype' END,
      CASE WHEN length(verificationresult) > 4 THEN 'length:verificationresult' END,
      CASE WHEN length(usercode) > 4 THEN 'length:usercode' END
    ], lambda x: x IS NOT NULL) AS r
  FROM payment_legs
)
SELECT _id, unnest(r) AS violation FROM rules
UNION ALL
SELECT _id, 'duplicate:_id' FROM payment_legs WHERE _id IN (SELECT _id FROM payment_legs GROUP BY _id HAVING count(*) > 1)
UNION ALL
SELECT _id, 'duplicate:eventid' FROM payment_legs
WHERE eventid IN (SELECT eventid FROM payment_legs WHERE eventid IS NOT NULL GROUP BY eventid HAVING count(*) > 1)
