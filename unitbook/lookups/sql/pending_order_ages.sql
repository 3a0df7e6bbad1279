SELECT order_id, (DATE '2025-01-01' - business_date)::INT AS days_waiting
FROM unit_orders
WHERE lower(rtrim(status, ' ')) = 'pending' AND business_date < DATE '2025-01-01'
