-- Event IDs inserted more than once, with key range and content agreement (DuckDB).
SELECT eventid, count(*) AS copies, min(_id) AS first_id, max(_id) AS last_id,
       count(DISTINCT (eventid, transactionid, eventtime, direction, eventtype, creationdate, accountholdernationalid, accountholderaccount, counterpartynationalid, counterpartyaccount, tenantid, fromid, accountagentid, fromfibranchid, accountnumber, toid, accountidcode, counterpartyagentid, tofibranchid, counterpartynumber, counterpartyidcode, amount, msgtype, settlementclearingsystemcode, paymentclearingsystemreference, requestexecutiondate, settlementdate, destinationcountry, localinstrument, msgstatus, paymentmethod, settlementmethod, transactiontype, verificationresult, numberoftransactions, schemaversion, usercode)) = 1 AS same_content
FROM payment_legs WHERE eventid IS NOT NULL
GROUP BY eventid HAVING count(*) > 1
