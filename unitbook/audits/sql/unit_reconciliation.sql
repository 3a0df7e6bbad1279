WITH booked AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved'
      AND (lower(rtrim(kind, ' ')) IN ('div', 'surr')
           OR (lower(rtrim(kind, ' ')) = 'sell' AND lower(rtrim(settlement, ' ')) = 'h'))
), entries AS (
    SELECT o.account_id, s.stock_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE o.account_id IS NOT NULL
), ordered AS (
    SELECT account_id, sum(CASE kind WHEN 'surr' THEN -units ELSE units END) AS units
    FROM booked GROUP BY account_id
), recorded AS (
    SELECT * FROM entries QUALIFY stock_id = max(stock_id) OVER (PARTITION BY account_id)
)
SELECT account_id, coalesce(units, 0)::DECIMAL(28,4) AS order_units, stock_id,
       coalesce(remaining_units, 0)::DECIMAL(18,4) AS stock_units,
       (stock_units - order_units)::DECIMAL(28,4) AS difference
FROM (SELECT DISTINCT account_id FROM unit_orders WHERE account_id IS NOT NULL)
LEFT JOIN ordered USING (account_id) LEFT JOIN recorded USING (account_id)
WHERE difference <> 0
