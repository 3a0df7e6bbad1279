SELECT account_id, date_diff('month', opened_on, DATE '2025-01-01')::INT AS months_open
FROM accounts
