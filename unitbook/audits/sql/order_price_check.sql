WITH normalised_orders AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount,
           lower(rtrim(status, ' ')) AS status, lower(rtrim(settlement, ' ')) AS settlement
    FROM unit_orders
), quotes AS (
    SELECT fund_id, nav_date, 'sell' AS kind, sell_price AS price FROM navs
    UNION ALL
    SELECT fund_id, nav_date, 'surr', surrender_price FROM navs
), prices AS (
    SELECT fund_id, kind, nav_date, max(price) AS price
    FROM quotes WHERE price > 0 AND nav_date IS NOT NULL GROUP BY ALL
)
SELECT order_id, a.fund_id, nav_date, price, amount,
       (units::DECIMAL(19,4) * price)::DECIMAL(31,8) AS expected_amount
FROM normalised_orders o JOIN accounts a USING (account_id)
ASOF LEFT JOIN prices p ON p.fund_id = a.fund_id AND p.kind = o.kind AND business_date >= nav_date
WHERE status = 'approved' AND o.kind IN ('sell', 'surr') AND units > 0 AND amount IS NOT NULL
  AND business_date IS NOT NULL
  AND (price IS NULL OR abs(amount - expected_amount) * 100 > expected_amount)
