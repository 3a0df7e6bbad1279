WITH dealt AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved'
      AND (lower(rtrim(kind, ' ')) = 'surr'
           OR (lower(rtrim(kind, ' ')) = 'sell' AND lower(rtrim(settlement, ' ')) = 'h'))
), ordered AS (
    SELECT account_id, amount, count(*) AS n, max(business_date) AS last_date
    FROM dealt GROUP BY ALL
), paid AS (
    SELECT account_id, amount, count(*) AS n, max(business_date) AS last_date
    FROM cash_txns GROUP BY ALL
)
SELECT coalesce(o.account_id, p.account_id) AS account_id, coalesce(o.amount, p.amount) AS amount,
       coalesce(o.n, 0) AS order_count, coalesce(p.n, 0) AS txn_count,
       (coalesce(o.amount, p.amount) * (txn_count - order_count))::DECIMAL(28,2)
           AS unexplained_amount,
       o.last_date AS last_order_date, p.last_date AS last_txn_date
FROM ordered o
FULL JOIN paid p
       ON o.account_id IS NOT DISTINCT FROM p.account_id AND o.amount IS NOT DISTINCT FROM p.amount
WHERE order_count <> txn_count
