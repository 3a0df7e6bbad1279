SELECT reg_no, investor_name, fund_name, opened_on AS first_date_of_investment,
       date_diff('month', opened_on, DATE '2024-12-01')::INT AS duration_in_months,
       amount AS surrender_amount, remaining_units AS unit_held, user_name AS rm_name
FROM unit_orders o JOIN accounts USING (account_id) JOIN funds USING (fund_id)
JOIN investors USING (investor_id) JOIN managers USING (employee_code)
JOIN unit_stock USING (order_id)
WHERE lower(rtrim(kind, ' ')) = 'surr' AND plan_type_id = 1
  AND o.business_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
