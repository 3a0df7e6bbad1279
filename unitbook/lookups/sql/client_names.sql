SELECT investor_id, coalesce(investor_name, institution_name) AS client_name FROM investors
