SELECT account_id, stock_id, s.business_date, remaining_units, free_units
FROM unit_stock s JOIN unit_orders USING (order_id)
WHERE account_id IS NOT NULL
QUALIFY stock_id = max(stock_id) OVER (PARTITION BY account_id)
