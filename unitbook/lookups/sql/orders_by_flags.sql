WITH normalised_orders AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount,
           lower(rtrim(status, ' ')) AS status, lower(rtrim(settlement, ' ')) AS settlement
    FROM unit_orders
)
SELECT kind, status, settlement, count(*) AS order_count, sum(amount)::DECIMAL(28,2) AS total_amount
FROM normalised_orders GROUP BY kind, status, settlement
