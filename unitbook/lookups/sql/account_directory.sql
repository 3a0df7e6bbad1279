SELECT account_id, reg_no, client_code, fund_name, user_name
FROM accounts JOIN investors USING (investor_id) JOIN funds USING (fund_id)
JOIN managers ON user_id = agent_id
