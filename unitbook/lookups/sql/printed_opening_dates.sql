SELECT account_id, strftime(opened_on, '%Y-%m-%d') AS opened_on_text FROM accounts
