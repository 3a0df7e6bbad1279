WITH normalised_orders AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount,
           lower(rtrim(status, ' ')) AS status, lower(rtrim(settlement, ' ')) AS settlement
    FROM unit_orders
), approved AS (
    SELECT * FROM normalised_orders WHERE status = 'approved'
), sets AS (
    SELECT account_id, business_date, kind, amount, min(order_id) AS original_id, count(*) AS copies
    FROM approved GROUP BY ALL
)
SELECT order_id, original_id, account_id, business_date, kind, amount, copies
FROM approved JOIN sets USING (account_id, business_date, kind, amount)
WHERE order_id <> original_id
