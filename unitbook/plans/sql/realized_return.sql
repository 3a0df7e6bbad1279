WITH dealt AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved'
      AND (lower(rtrim(kind, ' ')) = 'surr'
           OR (lower(rtrim(kind, ' ')) = 'sell' AND lower(rtrim(settlement, ' ')) = 'h'))
), entries AS (
    SELECT o.account_id, s.stock_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE o.account_id IS NOT NULL
), totals AS (
    SELECT account_id, coalesce(sum(amount) FILTER (kind = 'sell'), 0)::DECIMAL(28,2) AS paid_in,
           coalesce(sum(amount) FILTER (kind = 'surr'), 0)::DECIMAL(28,2) AS paid_out
    FROM dealt GROUP BY account_id HAVING bool_or(kind = 'surr')
), last_entries AS (
    SELECT * FROM entries QUALIFY stock_id = max(stock_id) OVER (PARTITION BY account_id)
)
SELECT account_id, investor_id, paid_in, paid_out,
       (paid_out - paid_in)::DECIMAL(28,2) AS total_return,
       CASE WHEN paid_in > 0 THEN (paid_out - paid_in)::DOUBLE / paid_in::DOUBLE END AS return_ratio
FROM accounts JOIN totals USING (account_id) JOIN last_entries USING (account_id)
WHERE coalesce(remaining_units, 0) = 0
