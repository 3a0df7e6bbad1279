WITH nets AS (
    SELECT account_id,
           sum(CASE WHEN lower(rtrim(kind, ' ')) = 'sell' THEN units ELSE 0 END)
           - sum(CASE WHEN lower(rtrim(kind, ' ')) = 'surr' THEN units ELSE 0 END) AS net
    FROM unit_orders WHERE account_id IS NOT NULL GROUP BY account_id
), entries AS (
    SELECT o.account_id, s.stock_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE o.account_id IS NOT NULL
), owned AS (
    SELECT * FROM accounts JOIN investors USING (investor_id) JOIN nets USING (account_id)
), candidates AS (
    SELECT * FROM owned
    WHERE lower(rtrim(status, ' ')) = 'approved'
      AND account_id IN (SELECT account_id FROM entries
                         WHERE stock_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31')
)
SELECT account_id, investor_id, client_code,
       EXISTS (SELECT 1 FROM owned k WHERE k.client_code = c.client_code AND k.net > 0)
           AS holds_elsewhere
FROM candidates c
WHERE net = 0
  AND NOT EXISTS (SELECT 1 FROM candidates k WHERE k.client_code = c.client_code AND k.net > 0)
