WITH purchases AS (
    SELECT order_id, account_id, business_date, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved' AND lower(rtrim(kind, ' ')) = 'sell'
      AND lower(rtrim(settlement, ' ')) = 'h'
)
SELECT amount, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS purchase_total
FROM purchases WHERE amount IS NOT NULL
GROUP BY amount
QUALIFY estimated_count >= purchase_total * 0.0015::DOUBLE
