SELECT order_id, account_id, business_date, kind, units, amount, status, settlement
FROM unit_orders ANTI JOIN order_changes USING (order_id)
UNION ALL
SELECT order_id, account_id, business_date, kind, units, amount, status, settlement
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
    AND change_type <> 'delete'
