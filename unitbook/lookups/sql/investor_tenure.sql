SELECT investor_id, date_diff('year', registered_on, DATE '2025-01-01')::INT AS years_registered
FROM investors
