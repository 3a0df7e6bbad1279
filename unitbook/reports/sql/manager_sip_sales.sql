WITH normalised_orders AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount,
           lower(rtrim(status, ' ')) AS status, lower(rtrim(settlement, ' ')) AS settlement
    FROM unit_orders
)
SELECT user_name AS name, count(*) AS conversion, sum(amount)::DECIMAL(28,2) AS total_amount
FROM normalised_orders o JOIN accounts USING (account_id) JOIN investors i USING (investor_id)
LEFT JOIN managers ON user_id = agent_id
WHERE o.status = 'approved' AND kind = 'sell' AND plan_type_id = 1
  AND opened_on BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
GROUP BY i.employee_code, user_name
