WITH normalised_orders AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount,
           lower(rtrim(status, ' ')) AS status, lower(rtrim(settlement, ' ')) AS settlement
    FROM unit_orders
), snapshots AS (
    SELECT o.account_id, s.stock_id, s.order_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE s.business_date <= DATE '2024-12-31' AND o.account_id IS NOT NULL
    QUALIFY s.stock_id = max(s.stock_id) OVER (PARTITION BY o.account_id)
), last_navs AS (
    SELECT * FROM navs n
    WHERE nav_date = (SELECT max(nav_date) FROM navs WHERE fund_id = n.fund_id)
), activity AS (
    SELECT account_id, sum(amount) FILTER (kind <> 'surr') AS invested,
           count(*) FILTER (kind = 'surr') AS surrenders, max(business_date) AS last_date
    FROM normalised_orders GROUP BY account_id
), newest_stock AS (
    SELECT order_id, fund_id, free_units FROM unit_stock
    QUALIFY business_date = max(business_date) OVER (PARTITION BY order_id)
)
SELECT DISTINCT investor_name, client_code, occupation, reg_no, fund_name,
       (2025 - year(birth_date) - (dayofyear(birth_date) > 1)::INT)::INT AS age,
       gender, mailing_address, invested::DECIMAL(28,2) AS total_investment,
       (free_units::DECIMAL(19,4) * sell_price)::DECIMAL(31,8) AS current_investment,
       date_diff('month', o.business_date, DATE '2025-01-01')::INT AS months_of_investment,
       CASE plan_type_id WHEN 1 THEN 'SIP' WHEN 2 THEN 'NON SIP' END AS fund_type,
       surrenders AS surr_frequency
FROM snapshots s JOIN activity USING (account_id) JOIN accounts a USING (account_id)
JOIN investors i USING (investor_id) JOIN unit_orders o ON o.order_id = s.order_id
LEFT JOIN occupations USING (occupation_id)
LEFT JOIN funds f ON f.fund_id = a.fund_id
LEFT JOIN last_navs n ON n.fund_id = a.fund_id
LEFT JOIN newest_stock k
       ON k.order_id = s.order_id AND k.fund_id = a.fund_id AND k.free_units > 0
      AND o.business_date = last_date
WHERE remaining_units > 0 AND lower(rtrim(i.status, ' ')) = 'approved'
  AND registered_on <= DATE '2024-12-31' AND investor_name IS NOT NULL
