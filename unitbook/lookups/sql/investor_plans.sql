SELECT DISTINCT investor_id, fund_id, plan_type_id FROM accounts
