WITH purchases AS (
    SELECT order_id, account_id, business_date, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved' AND lower(rtrim(kind, ' ')) = 'sell'
      AND lower(rtrim(settlement, ' ')) = 'h'
)
SELECT coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_sell_amount
FROM purchases WHERE business_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
