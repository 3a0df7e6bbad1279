WITH last_navs AS (
    SELECT * FROM navs n
    WHERE nav_date = (SELECT max(nav_date) FROM navs WHERE fund_id = n.fund_id)
)
SELECT account_id, order_id, stock_id, fund_id, free_units, nav_date, sell_price,
       (free_units::DECIMAL(19,4) * sell_price)::DECIMAL(31,8) AS market_value
FROM unit_orders o JOIN unit_stock s USING (order_id) LEFT JOIN last_navs USING (fund_id)
WHERE o.business_date = (SELECT max(business_date) FROM unit_orders WHERE account_id = o.account_id)
  AND s.business_date = (SELECT max(business_date) FROM unit_stock WHERE order_id = s.order_id)
  AND free_units > 0
