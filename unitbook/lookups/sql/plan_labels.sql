SELECT account_id, CASE WHEN plan_type_id = 1 THEN 'SIP' ELSE 'NON-SIP' END AS investment_type,
       CASE plan_type_id WHEN 1 THEN 'SIP' WHEN 2 THEN 'NON SIP' END AS fund_type
FROM accounts
