WITH nets AS (
    SELECT account_id,
           sum(CASE WHEN lower(rtrim(kind, ' ')) = 'sell' THEN units ELSE 0 END)
           - sum(CASE WHEN lower(rtrim(kind, ' ')) = 'surr' THEN units ELSE 0 END) AS net
    FROM unit_orders WHERE account_id IS NOT NULL GROUP BY account_id
), entries AS (
    SELECT o.account_id, s.stock_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE o.account_id IS NOT NULL
)
SELECT count(client_code) AS no_of_full_surrender_investor
FROM (SELECT client_code
      FROM entries JOIN nets USING (account_id) JOIN accounts USING (account_id)
      JOIN investors USING (investor_id)
      WHERE lower(rtrim(status, ' ')) = 'approved'
        AND stock_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
      GROUP BY client_code HAVING max(net) = 0)
