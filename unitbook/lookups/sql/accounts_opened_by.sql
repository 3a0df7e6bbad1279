SELECT * FROM accounts WHERE opened_on <= DATE '2024-12-31'
