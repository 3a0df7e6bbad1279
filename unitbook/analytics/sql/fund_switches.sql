WITH dealt AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved'
      AND (lower(rtrim(kind, ' ')) = 'surr'
           OR (lower(rtrim(kind, ' ')) = 'sell' AND lower(rtrim(settlement, ' ')) = 'h'))
), owned AS (
    SELECT * FROM dealt JOIN accounts USING (account_id)
)
SELECT r.order_id AS redemption_id, p.order_id AS purchase_id, investor_id,
       r.fund_id AS from_fund_id, p.fund_id AS to_fund_id,
       (p.business_date - r.business_date)::INT AS days_between,
       r.amount AS redeemed_amount, p.amount AS purchased_amount
FROM owned r JOIN owned p USING (investor_id)
WHERE r.kind = 'surr' AND p.kind = 'sell' AND p.fund_id <> r.fund_id
  AND p.business_date - r.business_date BETWEEN 0 AND 7
QUALIFY row_number() OVER (PARTITION BY r.order_id ORDER BY p.business_date, p.order_id) = 1
