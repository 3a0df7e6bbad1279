WITH snapshots AS (
    SELECT o.account_id, s.stock_id, s.order_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE s.business_date <= DATE '2024-12-31' AND o.account_id IS NOT NULL
    QUALIFY s.stock_id = max(s.stock_id) OVER (PARTITION BY o.account_id)
), held AS (
    SELECT fund_id, investor_id, count(*) OVER (PARTITION BY fund_id) AS holders
    FROM snapshots JOIN accounts USING (account_id)
    WHERE remaining_units > 0
    GROUP BY fund_id, investor_id
)
SELECT a.fund_id AS fund_a, b.fund_id AS fund_b, a.holders AS holders_a, b.holders AS holders_b,
       count(*) AS common_holders, count(*) / (a.holders + b.holders - count(*)) AS overlap
FROM held a JOIN held b USING (investor_id)
WHERE a.fund_id < b.fund_id
GROUP BY a.fund_id, b.fund_id, a.holders, b.holders
