WITH snapshots AS (
    SELECT o.account_id, s.stock_id, s.order_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE s.business_date <= DATE '2024-12-31' AND o.account_id IS NOT NULL
    QUALIFY s.stock_id = max(s.stock_id) OVER (PARTITION BY o.account_id)
)
SELECT * FROM snapshots
