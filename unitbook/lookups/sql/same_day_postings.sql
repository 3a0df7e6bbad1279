SELECT stock_id, order_id, account_id, business_date
FROM unit_stock JOIN unit_orders USING (order_id, business_date)
