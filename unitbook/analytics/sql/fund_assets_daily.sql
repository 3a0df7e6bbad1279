WITH entries AS (
    SELECT o.account_id, s.stock_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE o.account_id IS NOT NULL
), balances AS (
    SELECT business_date, max(stock_id) AS stock_id
    FROM business_days JOIN entries ON stock_date <= business_date
    GROUP BY business_date, account_id
), totals AS (
    SELECT fund_id, business_date, count(*) AS holder_accounts,
           sum(remaining_units)::DECIMAL(28,4) AS units
    FROM balances JOIN entries USING (stock_id) JOIN accounts USING (account_id)
    WHERE remaining_units > 0 AND fund_id IS NOT NULL
    GROUP BY fund_id, business_date
), priced AS (
    SELECT *, (SELECT first(sell_price ORDER BY nav_date DESC, sell_price DESC) FROM navs n
               WHERE n.fund_id = t.fund_id AND nav_date <= business_date AND sell_price > 0)
                  AS price
    FROM totals t
)
SELECT *, (units * price)::DECIMAL(38,8) AS assets FROM priced
