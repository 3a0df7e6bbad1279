SELECT order_id, account_id, business_date, amount
FROM unit_orders
WHERE lower(rtrim(status, ' ')) = 'approved' AND lower(rtrim(kind, ' ')) = 'surr'
ORDER BY amount DESC NULLS LAST, order_id LIMIT 20
