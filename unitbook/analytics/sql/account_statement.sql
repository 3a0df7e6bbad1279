WITH booked AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved'
      AND (lower(rtrim(kind, ' ')) IN ('div', 'surr')
           OR (lower(rtrim(kind, ' ')) = 'sell' AND lower(rtrim(settlement, ' ')) = 'h'))
), lines AS (
    SELECT order_id, account_id, business_date,
           coalesce(CASE kind WHEN 'surr' THEN -units ELSE units END, 0) AS change,
           coalesce(CASE kind WHEN 'surr' THEN -amount WHEN 'sell' THEN amount END, 0) AS paid
    FROM booked WHERE account_id IS NOT NULL AND business_date IS NOT NULL
)
SELECT order_id, account_id, business_date, row_number() OVER w AS line_no,
       change::DECIMAL(18,4) AS unit_change, (sum(change) OVER w)::DECIMAL(28,4) AS running_units,
       (sum(paid) OVER w)::DECIMAL(28,2) AS running_invested
FROM lines
WINDOW w AS (PARTITION BY account_id ORDER BY business_date, order_id)
