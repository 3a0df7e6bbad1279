WITH normalised_orders AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount,
           lower(rtrim(status, ' ')) AS status, lower(rtrim(settlement, ' ')) AS settlement
    FROM unit_orders
)
SELECT order_id, 'no_account' AS rule FROM normalised_orders ANTI JOIN accounts USING (account_id)
UNION ALL
SELECT order_id, 'no_date' FROM normalised_orders WHERE business_date IS NULL
UNION ALL
SELECT order_id, 'closed_day' FROM normalised_orders ANTI JOIN business_days USING (business_date)
WHERE business_date IS NOT NULL
UNION ALL
SELECT order_id, 'unknown_kind' FROM normalised_orders
WHERE coalesce(kind, '') NOT IN ('sell', 'div', 'surr')
UNION ALL
SELECT order_id, 'bad_units' FROM normalised_orders
WHERE status = 'approved' AND (units IS NULL OR units <= 0)
UNION ALL
SELECT order_id, 'bad_amount' FROM normalised_orders
WHERE status = 'approved' AND (amount IS NULL OR amount <= 0)
