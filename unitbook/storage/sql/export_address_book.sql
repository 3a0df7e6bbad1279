SELECT investor_id,
       coalesce(nullif(coalesce(investor_name, institution_name), ''), 'N/A') AS client_name,
       coalesce(nullif(client_code, ''), 'N/A') AS client_code,
       registered_on,
       coalesce(nullif(mailing_address, ''), 'N/A') AS mailing_address,
       coalesce(nullif(mobile, ''), 'N/A') AS mobile,
       coalesce(nullif(email, ''), 'N/A') AS email
FROM investors
