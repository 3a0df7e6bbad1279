SELECT investor_id, client_code, institution_name
FROM investors WHERE investor_name IS NULL AND institution_name IS NOT NULL
