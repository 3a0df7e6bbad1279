WITH normalised_orders AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount,
           lower(rtrim(status, ' ')) AS status, lower(rtrim(settlement, ' ')) AS settlement
    FROM unit_orders
)
SELECT * FROM normalised_orders
WHERE status = 'approved' AND kind IN ('sell', 'surr') AND settlement <> 'h'
