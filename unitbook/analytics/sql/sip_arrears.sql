WITH snapshots AS (
    SELECT o.account_id, s.stock_id, s.order_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE s.business_date <= DATE '2024-12-31' AND o.account_id IS NOT NULL
    QUALIFY s.stock_id = max(s.stock_id) OVER (PARTITION BY o.account_id)
), purchases AS (
    SELECT order_id, account_id, business_date, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved' AND lower(rtrim(kind, ' ')) = 'sell'
      AND lower(rtrim(settlement, ' ')) = 'h'
), payments AS (
    SELECT account_id, max(business_date) AS last_paid_on
    FROM purchases WHERE business_date <= DATE '2024-12-31' GROUP BY account_id
)
SELECT account_id, investor_id, remaining_units, last_paid_on,
       date_diff('month', last_paid_on, DATE '2024-12-31')::INT AS months_missed,
       EXISTS (SELECT 1 FROM unit_orders o
               WHERE o.account_id = a.account_id AND lower(rtrim(kind, ' ')) = 'sell'
                 AND lower(rtrim(settlement, ' ')) = 'd'
                 AND business_date > last_paid_on AND business_date <= DATE '2024-12-31')
           AS payment_failed
FROM accounts a JOIN snapshots USING (account_id) JOIN payments USING (account_id)
WHERE plan_type_id = 1 AND remaining_units > 0 AND last_paid_on < DATE '2024-12-01'
