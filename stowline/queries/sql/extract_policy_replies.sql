SELECT reply_id, outcome, body[:256] AS stored_body, lisp, policy_label, security_label,
    nullif((usable -> '$.objectpolicy')::VARCHAR, 'null') AS objectpolicy,
    nullif((usable -> '$.security')::VARCHAR, 'null') AS security,
    nullif((usable -> '$.originalobjectpolicy')::VARCHAR, 'null') AS originalobjectpolicy
FROM (SELECT *, if(outcome = 'ok', document, NULL) AS usable FROM replies)
