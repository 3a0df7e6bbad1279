WITH orders AS (
    SELECT order_id, account_id, lower(rtrim(kind, ' ')) AS kind, units
    FROM unit_orders
    WHERE business_date < DATE '2024-12-01' AND account_id IS NOT NULL
), dealt AS (
    SELECT account_id,
           sum(CASE WHEN kind IN ('sell', 'div') THEN units ELSE 0 END)
               - sum(CASE WHEN kind = 'surr' THEN units ELSE 0 END) AS units_held
    FROM orders
    GROUP BY account_id
), recorded AS (
    SELECT account_id, stock_id, remaining_units
    FROM unit_stock JOIN orders USING (order_id)
    WHERE business_date < DATE '2024-12-01'
    QUALIFY stock_id = max(stock_id) OVER (PARTITION BY account_id)
), paid AS (
    SELECT account_id, min(business_date) AS first_txn_date
    FROM cash_txns
    WHERE business_date < DATE '2024-12-01' AND account_id IS NOT NULL
    GROUP BY account_id
)
SELECT account_id, stock_id, remaining_units, CAST(units_held AS DECIMAL(28, 4)) AS units_held,
       first_txn_date
FROM dealt LEFT JOIN recorded USING (account_id) FULL JOIN paid USING (account_id)
