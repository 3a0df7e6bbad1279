WITH snapshots AS (
    SELECT o.account_id, s.stock_id, s.order_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE s.business_date <= DATE '2024-12-31' AND o.account_id IS NOT NULL
    QUALIFY s.stock_id = max(s.stock_id) OVER (PARTITION BY o.account_id)
), dealings AS (
    SELECT investor_id, max(business_date) AS last_dealing_date
    FROM unit_orders JOIN accounts USING (account_id)
    WHERE lower(rtrim(kind, ' ')) IN ('sell', 'surr') AND business_date <= DATE '2024-12-31'
    GROUP BY investor_id
)
SELECT account_id, investor_id, remaining_units, last_dealing_date,
       date_diff('month', last_dealing_date, DATE '2024-12-31')::INT AS idle_months
FROM snapshots JOIN accounts USING (account_id) LEFT JOIN dealings USING (investor_id)
WHERE remaining_units > 0 AND year(last_dealing_date) IS DISTINCT FROM 2024
