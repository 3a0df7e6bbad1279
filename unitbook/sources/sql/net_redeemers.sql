WITH dealt AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved'
      AND (lower(rtrim(kind, ' ')) = 'surr'
           OR (lower(rtrim(kind, ' ')) = 'sell' AND lower(rtrim(settlement, ' ')) = 'h'))
)
SELECT account_id, fund_name,
       coalesce(sum(amount) FILTER (kind = 'sell'), 0)::DECIMAL(28,2) AS purchased,
       coalesce(sum(amount) FILTER (kind = 'surr'), 0)::DECIMAL(28,2) AS redeemed
FROM dealt JOIN accounts USING (account_id) LEFT JOIN funds USING (fund_id)
WHERE business_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
GROUP BY account_id, fund_name HAVING redeemed > purchased
