-- Raw payment messages mapped onto transaction columns (DuckDB).
WITH parsed AS (
  SELECT msg_id, body,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN true ELSE false END AS ok
  FROM payment_messages
),
kvs AS (
  SELECT msg_id, ok,
    CASE WHEN ok THEN list_transform(json_keys(body), lambda
         k: {'k': k, 'v': CASE WHEN json_type(body, '$."' || replace(k, '"', '\"') || '"') = 'VARCHAR'
                               THEN json_extract_string(body, '$."' || replace(k, '"', '\"') || '"')
                               WHEN json_type(body, '$."' || replace(k, '"', '\"') || '"') = 'NULL' THEN NULL
                               ELSE CAST(json_extract(body, '$."' || replace(k, '"', '\"') || '"') AS VARCHAR) END}) END AS kv
  FROM parsed
),
picked AS (
  SELECT msg_id, ok,
    list_filter(kv, lambda x: lower(x.k) = 'eventid')[1].v AS v_eventid,
    list_filter(kv, lambda x: lower(x.k) = 'transactionid')[1].v AS v_transactionid,
    list_filter(kv, lambda x: lower(x.k) = 'eventtime')[1].v AS v_eventtime,
    list_filter(kv, lambda x: lower(x.k) = 'direction')[1].v AS v_direction,
    list_filter(kv, lambda x: lower(x.k) = 'eventtype')[1].v AS v_eventtype,
    list_filter(kv, lambda x: lower(x.k) = 'creationdate')[1].v AS v_creationdate,
    list_filter(kv, lambda x: lower(x.k) = 'accountholdernationalid')[1].v AS v_accountholdernationalid,
    list_filter(kv, lambda x: lower(x.k) = 'accountholderaccount')[1].v AS v_accountholderaccount,
    list_filter(kv, lambda x: lower(x.k) = 'counterpartynationalid')[1].v AS v_counterpartynationalid,
    list_filter(kv, lambda x: lower(x.k) = 'counterpartyaccount')[1].v AS v_counterpartyaccount,
    list_filter(kv, lambda x: lower(x.k) = 'tenantid')[1].v AS v_tenantid,
    list_filter(kv, lambda x: lower(x.k) = 'fromid')[1].v AS v_fromid,
    list_filter(kv, lambda x: lower(x.k) = 'accountagentid')[1].v AS v_accountagentid,
    list_filter(kv, lambda x: lower(x.k) = 'fromfibranchid')[1].v AS v_fromfibranchid,
    list_filter(kv, lambda x: lower(x.k) = 'accountnumber')[1].v AS v_accountnumber,
    list_filter(kv, lambda x: lower(x.k) = 'toid')[1].v AS v_toid,
    list_filter(kv, lambda x: lower(x.k) = 'accountidcode')[1].v AS v_accountidcode,
    list_filter(kv, lambda x: lower(x.k) = 'counterpartyagentid')[1].v AS v_counterpartyagentid,
    list_filter(kv, lambda x: lower(x.k) = 'tofibranchid')[1].v AS v_tofibranchid,
    list_filter(kv, lambda x: lower(x.k) = 'counterpartynumber')[1].v AS v_counterpartynumber,
    list_filter(kv, lambda x: lower(x.k) = 'counterpartyidcode')[1].v AS v_counterpartyidcode,
    list_filter(kv, lambda x: lower(x.k) = 'amount')[1].v AS v_amount,
    list_filter(kv, lambda x: lower(x.k) = 'msgtype')[1].v AS v_msgtype,
    list_filter(kv, lambda x: lower(x.k) = 'settlementclearingsystemcode')[1].v AS v_settlementclearingsystemcode,
    list_filter(kv, lambda x: lower(x.k) = 'paymentclearingsystemreference')[1].v AS v_paymentclearingsystemreference,
    list_filter(kv, lambda x: lower(x.k) = 'requestexecutiondate')[1].v AS v_requestexecutiondate,
    list_filter(kv, lambda x: lower(x.k) = 'settlementdate')[1].v AS v_settlementdate,
    list_filter(kv, lambda x: lower(x.k) = 'destinationcountry')[1].v AS v_destinationcountry,
    list_filter(kv, lambda x: lower(x.k) = 'localinstrument')[1].v AS v_localinstrument,
    list_filter(kv, lambda x: lower(x.k) = 'msgstatus')[1].v AS v_msgstatus,
    list_filter(kv, lambda x: lower(x.k) = 'paymentmethod')[1].v AS v_paymentmethod,
    list_filter(kv, lambda x: lower(x.k) = 'settlementmethod')[1].v AS v_settlementmethod,
    list_filter(kv, lambda x: lower(x.k) = 'transactiontype')[1].v AS v_transactiontype,
    list_filter(kv, lambda x: lower(x.k) = 'verificationresult')[1].v AS v_verificationresult,
    list_filter(kv, lambda x: lower(x.k) = 'numberoftransactions')[1].v AS v_numberoftransactions,
    list_filter(kv, lambda x: lower(x.k) = 'schemaversion')[1].v AS v_schemaversion,
    list_filter(kv, lambda x: lower(x.k) = 'usercode')[1].v AS v_usercode
  FROM kvs
),
conformed AS (
  SELECT msg_id, ok,
    v_eventid AS eventid,
    v_transactionid AS transactionid,
    v_eventtime AS eventtime,
    v_direction AS direction,
    v_eventtype AS eventtype,
    v_creationdate AS creationdate,
    v_accountholdernationalid AS accountholdernationalid,
    v_accountholderaccount AS accountholderaccount,
    v_counterpartynationalid AS counterpartynationalid,
    v_counterpartyaccount AS counterpartyaccount,
    v_tenantid AS tenantid,
    v_fromid AS fromid,
    v_accountagentid AS accountagentid,
    v_fromfibranchid AS fromfibranchid,
    v_accountnumber AS accountnumber,
    v_toid AS toid,
    v_accountidcode AS accountidcode,
    v_counterpartyagentid AS counterpartyagentid,
    v_tofibranchid AS tofibranchid,
    v_counterpartynumber AS counterpartynumber,
    v_counterpartyidcode AS counterpartyidcode,
    v_amount AS amount,
    v_msgtype AS msgtype,
    v_settlementclearingsystemcode AS settlementclearingsystemcode,
    v_paymentclearingsystemreference AS paymentclearingsystemreference,
    v_requestexecutiondate AS requestexecutiondate,
    v_settlementdate AS settlementdate,
    v_destinationcountry AS destinationcountry,
    v_localinstrument AS localinstrument,
    v_msgstatus AS msgstatus,
    v_paymentmethod AS paymentmethod,
    v_settlementmethod AS settlementmethod,
    v_transactiontype AS transactiontype,
    v_verificationresult AS verificationresult,
    CASE WHEN try_cast(v_numberoftransactions AS DOUBLE) = floor(try_cast(v_numberoftransactions AS DOUBLE)) AND abs(try_cast(v_numberoftransactions AS DOUBLE)) <= 2147483647 THEN CAST(try_cast(v_numberoftransactions AS DOUBLE) AS INTEGER) END AS numberoftransactions,
    CASE WHEN try_cast(v_schemaversion AS DOUBLE) = floor(try_cast(v_schemaversion AS DOUBLE)) AND abs(try_cast(v_schemaversion AS DOUBLE)) <= 2147483647 THEN CAST(try_cast(v_schemaversion AS DOUBLE) AS INTEGER) END AS schemaversion,
    v_usercode AS usercode
  FROM picked
)
SELECT msg_id, eventid, transactionid, eventtime, direction, eventtype, creationdate, accountholdernationalid, accountholderaccount, counterpartynationalid, counterpartyaccount, tenantid, fromid, accountagentid, fromfibranchid, accountnumber, toid, accountidcode, counterpartyagentid, tofibranchid, counterpartynumber, counterpartyidcode, amount, msgtype, settlementclearingsystemcode, paymentclearingsystemreference, requestexecutiondate, settlementdate, destinationcountry, localinstrument, msgstatus, paymentmethod, settlementmethod, transactiontype, verificationresult, numberoftransactions, schemaversion, usercode FROM conformed WHERE ok
