WITH held AS (
    SELECT account_id,
           sum(CASE WHEN lower(rtrim(kind, ' ')) IN ('sell', 'div') THEN units ELSE 0 END)
           - sum(CASE WHEN lower(rtrim(kind, ' ')) = 'surr' THEN units ELSE 0 END) AS units
    FROM unit_orders WHERE business_date <= DATE '2024-12-31' GROUP BY account_id
), plans AS (
    SELECT account_id FROM accounts JOIN investors USING (investor_id) WHERE plan_type_id = 1
), first_txns AS (
    SELECT account_id, business_date FROM cash_txns
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY business_date NULLS FIRST) = 1
)
SELECT account_id, 'started' AS movement, business_date AS movement_date
FROM plans JOIN first_txns USING (account_id)
WHERE business_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
  AND account_id IN (SELECT account_id FROM unit_orders)
UNION ALL
SELECT account_id, 'closed', max(business_date)
FROM plans JOIN held USING (account_id) JOIN unit_orders USING (account_id)
WHERE held.units = 0 AND business_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
  AND order_id IN (SELECT order_id FROM unit_stock)
GROUP BY account_id
