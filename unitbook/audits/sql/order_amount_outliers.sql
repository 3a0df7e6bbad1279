WITH purchases AS (
    SELECT order_id, account_id, business_date, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved' AND lower(rtrim(kind, ' ')) = 'sell'
      AND lower(rtrim(settlement, ' ')) = 'h'
), usual AS (
    SELECT account_id, count(*) AS purchase_count,
           median(amount::DECIMAL(19,3))::DECIMAL(19,3) AS median_amount
    FROM purchases WHERE amount > 0 GROUP BY account_id
)
SELECT order_id, account_id, amount, purchase_count, median_amount
FROM purchases JOIN usual USING (account_id)
WHERE purchase_count >= 5 AND amount > 10 * median_amount
