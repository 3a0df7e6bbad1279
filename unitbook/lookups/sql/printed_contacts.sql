SELECT investor_id, coalesce(nullif(mobile, ''), 'N/A') AS mobile,
       coalesce(nullif(email, ''), 'N/A') AS email
FROM investors
