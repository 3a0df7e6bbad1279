WITH snapshots AS (
    SELECT o.account_id, s.stock_id, s.order_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE s.business_date <= DATE '2024-12-31' AND o.account_id IS NOT NULL
    QUALIFY s.stock_id = max(s.stock_id) OVER (PARTITION BY o.account_id)
), prices AS (
    SELECT fund_id, sell_price AS price
    FROM navs WHERE sell_price > 0 AND nav_date <= DATE '2024-12-31'
    QUALIFY row_number() OVER (PARTITION BY fund_id ORDER BY nav_date DESC, sell_price DESC) = 1
), positions AS (
    SELECT investor_id, fund_id, count(*) AS held, count(price) AS priced,
           sum(remaining_units::DECIMAL(19,4) * price) AS worth
    FROM snapshots JOIN accounts USING (account_id) LEFT JOIN prices USING (fund_id)
    WHERE remaining_units > 0
    GROUP BY investor_id, fund_id
)
SELECT investor_id, sum(held)::BIGINT AS holder_accounts,
       sum(held - priced)::BIGINT AS unpriced_accounts, sum(worth)::DECIMAL(38,8) AS market_value,
       first(fund_id ORDER BY worth DESC, fund_id) FILTER (priced > 0) AS main_fund_id
FROM positions GROUP BY investor_id
