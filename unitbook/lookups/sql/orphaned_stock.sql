SELECT s.* FROM unit_stock s LEFT JOIN unit_orders o ON o.order_id = s.order_id
WHERE o.order_id IS NULL
