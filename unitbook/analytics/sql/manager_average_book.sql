WITH entries AS (
    SELECT o.account_id, s.stock_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE o.account_id IS NOT NULL
), days AS (
    SELECT DATE '2024-01-01' + n::INT AS day FROM range(366) AS t(n)
), balances AS (
    SELECT day, max(stock_id) AS stock_id
    FROM days JOIN entries ON stock_date <= day
    GROUP BY day, account_id
), prices AS (
    SELECT fund_id, day, first(sell_price ORDER BY nav_date DESC, sell_price DESC) AS price
    FROM days JOIN navs ON nav_date <= day
    WHERE sell_price > 0
    GROUP BY fund_id, day
)
SELECT agent_id, count(DISTINCT account_id) AS holder_accounts, count(*) AS holding_days,
       coalesce(sum(remaining_units::DECIMAL(19,4) * price), 0)::DOUBLE / 366 AS average_assets
FROM balances JOIN entries USING (stock_id) JOIN accounts USING (account_id)
JOIN investors USING (investor_id) LEFT JOIN prices USING (fund_id, day)
WHERE remaining_units > 0
GROUP BY agent_id
