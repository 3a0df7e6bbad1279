WITH last_navs AS (
    SELECT * FROM navs n
    WHERE nav_date = (SELECT max(nav_date) FROM navs WHERE fund_id = n.fund_id)
)
SELECT account_id, fund_id, nav_date, sell_price, surrender_price
FROM accounts JOIN last_navs USING (fund_id)
