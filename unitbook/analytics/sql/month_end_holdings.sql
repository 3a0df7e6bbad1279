WITH entries AS (
    SELECT o.account_id, s.stock_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE o.account_id IS NOT NULL
), month_ends AS (
    SELECT last_day(first_day::DATE) AS month_end
    FROM generate_series(DATE '2022-01-01', DATE '2025-03-01', INTERVAL 1 MONTH) AS t(first_day)
), balances AS (
    SELECT month_end, max(stock_id) AS stock_id
    FROM month_ends JOIN entries ON stock_date <= month_end
    GROUP BY month_end, account_id
)
SELECT account_id, month_end, stock_id, remaining_units
FROM balances JOIN entries USING (stock_id)
WHERE remaining_units > 0
