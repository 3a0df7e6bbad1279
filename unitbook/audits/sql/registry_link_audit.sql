WITH followed(link, value, matches) AS (
    SELECT 'accounts.investor_id', investor_id::VARCHAR,
           (SELECT count(*) FROM investors WHERE investor_id = t.investor_id) FROM accounts t
    UNION ALL
    SELECT 'unit_orders.account_id', account_id::VARCHAR,
           (SELECT count(*) FROM accounts WHERE account_id = t.account_id) FROM unit_orders t
    UNION ALL
    SELECT 'cash_txns.account_id', account_id::VARCHAR,
           (SELECT count(*) FROM accounts WHERE account_id = t.account_id) FROM cash_txns t
    UNION ALL
    SELECT 'unit_stock.order_id', order_id::VARCHAR,
           (SELECT count(*) FROM unit_orders WHERE order_id = t.order_id) FROM unit_stock t
    UNION ALL
    SELECT 'accounts.fund_id', fund_id::VARCHAR,
           (SELECT count(*) FROM funds WHERE fund_id = t.fund_id) FROM accounts t
    UNION ALL
    SELECT 'unit_stock.fund_id', fund_id::VARCHAR,
           (SELECT count(*) FROM funds WHERE fund_id = t.fund_id) FROM unit_stock t
    UNION ALL
    SELECT 'navs.fund_id', fund_id::VARCHAR,
           (SELECT count(*) FROM funds WHERE fund_id = t.fund_id) FROM navs t
    UNION ALL
    SELECT 'investors.occupation_id', occupation_id::VARCHAR,
           (SELECT count(*) FROM occupations WHERE occupation_id = t.occupation_id) FROM investors t
    UNION ALL
    SELECT 'investors.agent_id', agent_id::VARCHAR,
           (SELECT count(*) FROM managers WHERE user_id = t.agent_id) FROM investors t
    UNION ALL
    SELECT 'investors.employee_code', employee_code,
           (SELECT count(*) FROM managers WHERE employee_code = t.employee_code) FROM investors t
), links AS (
    SELECT unnest(['accounts.investor_id', 'unit_orders.account_id', 'cash_txns.account_id',
                   'unit_stock.order_id', 'accounts.fund_id', 'unit_stock.fund_id', 'navs.fund_id',
                   'investors.occupation_id', 'investors.agent_id', 'investors.employee_code'])
               AS link
)
SELECT link, count(matches) AS row_count, count(matches) - count(value) AS null_rows,
       count(value) FILTER (matches = 0) AS orphan_rows,
       count(*) FILTER (matches > 1) AS multiplied_rows,
       count(DISTINCT value) FILTER (matches = 0) AS orphan_values
FROM links LEFT JOIN followed USING (link) GROUP BY link
