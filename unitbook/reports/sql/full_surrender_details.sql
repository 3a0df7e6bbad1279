WITH nets AS (
    SELECT account_id,
           sum(CASE WHEN lower(rtrim(kind, ' ')) = 'sell' THEN units ELSE 0 END)
           - sum(CASE WHEN lower(rtrim(kind, ' ')) = 'surr' THEN units ELSE 0 END) AS net
    FROM unit_orders WHERE account_id IS NOT NULL GROUP BY account_id
), entries AS (
    SELECT o.account_id, s.stock_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE o.account_id IS NOT NULL
), dealt AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved'
      AND (lower(rtrim(kind, ' ')) = 'surr'
           OR (lower(rtrim(kind, ' ')) = 'sell' AND lower(rtrim(settlement, ' ')) = 'h'))
), candidates AS (
    SELECT *
    FROM accounts JOIN investors USING (investor_id) JOIN nets USING (account_id)
    WHERE lower(rtrim(status, ' ')) = 'approved'
      AND account_id IN (SELECT account_id FROM entries
                         WHERE stock_date BETWEEN DATE '2025-02-16' AND DATE '2025-02-22')
), cash AS (
    SELECT account_id, first(business_date ORDER BY business_date NULLS FIRST) AS first_date,
           first(amount ORDER BY txn_id DESC) AS last_amount
    FROM cash_txns GROUP BY account_id
), gains AS (
    SELECT account_id, sum(CASE kind WHEN 'surr' THEN amount ELSE -amount END) AS gain
    FROM dealt GROUP BY account_id
)
SELECT investor_name, client_code, user_name AS rm_name, mobile, email, fund_name,
       CASE WHEN plan_type_id = 1 THEN 'SIP' ELSE 'NON-SIP' END AS investment_type,
       first_date AS first_date_of_investment, last_amount AS surrender_amount,
       coalesce(sum(gain), 0)::DECIMAL(28,2) AS total_return
FROM candidates c
JOIN managers ON user_id = agent_id JOIN funds USING (fund_id) JOIN cash USING (account_id)
LEFT JOIN gains USING (account_id)
WHERE net = 0
  AND NOT EXISTS (SELECT 1 FROM candidates k WHERE k.client_code = c.client_code AND k.net > 0)
GROUP BY ALL
