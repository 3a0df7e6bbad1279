WITH prices AS (
    SELECT fund_id, nav_date, max(sell_price) AS price
    FROM navs WHERE sell_price > 0 AND nav_date IS NOT NULL GROUP BY fund_id, nav_date
)
SELECT stock_id, price, (remaining_units::DECIMAL(19,4) * price)::DECIMAL(38,8) AS market_value
FROM unit_stock s ASOF LEFT JOIN prices p ON p.fund_id = s.fund_id AND business_date >= nav_date
