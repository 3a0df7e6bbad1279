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
), holding AS (
    SELECT month_end, investor_id, count(*) FILTER (remaining_units > 0) > 0 AS holds
    FROM balances JOIN entries USING (stock_id) JOIN accounts USING (account_id)
    GROUP BY month_end, investor_id
), compared AS (
    SELECT *, coalesce(lag(holds) OVER w, false) AS held_last,
           count(*) FILTER (holds) OVER w AS months_held
    FROM holding
    WINDOW w AS (PARTITION BY investor_id ORDER BY month_end)
)
SELECT month_end, count(*) FILTER (holds) AS holders,
       count(*) FILTER (holds AND months_held = 1) AS first_time,
       count(*) FILTER (holds AND months_held > 1 AND NOT held_last) AS returned,
       count(*) FILTER (held_last AND NOT holds) AS departed
FROM month_ends LEFT JOIN compared USING (month_end)
GROUP BY month_end
