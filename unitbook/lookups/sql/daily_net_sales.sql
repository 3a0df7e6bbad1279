WITH dealt AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved'
      AND (lower(rtrim(kind, ' ')) = 'surr'
           OR (lower(rtrim(kind, ' ')) = 'sell' AND lower(rtrim(settlement, ' ')) = 'h'))
)
SELECT business_date,
       coalesce(sum(amount) FILTER (kind = 'sell'), 0)::DECIMAL(28,2) AS sell_amount,
       coalesce(sum(amount) FILTER (kind = 'surr'), 0)::DECIMAL(28,2) AS surrender_amount,
       (sell_amount - surrender_amount)::DECIMAL(28,2) AS net_amount
FROM dealt WHERE business_date IS NOT NULL GROUP BY business_date
