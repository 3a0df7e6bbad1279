WITH booked AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved'
      AND (lower(rtrim(kind, ' ')) IN ('div', 'surr')
           OR (lower(rtrim(kind, ' ')) = 'sell' AND lower(rtrim(settlement, ' ')) = 'h'))
), moves AS (
    SELECT fund_id, date_trunc('month', business_date)::DATE AS month, kind, units,
           CASE kind WHEN 'surr' THEN -units ELSE units END AS change
    FROM booked JOIN accounts USING (account_id)
    WHERE fund_id IS NOT NULL AND business_date IS NOT NULL
), months AS (
    SELECT fund_id,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM moves GROUP BY fund_id
), totals AS (
    SELECT fund_id, month_start,
           sum(change) FILTER (month < month_start) AS opening_units,
           sum(units) FILTER (month = month_start AND kind = 'sell') AS sold_units,
           sum(units) FILTER (month = month_start AND kind = 'div') AS dividend_units,
           sum(units) FILTER (month = month_start AND kind = 'surr') AS redeemed_units,
           sum(change) FILTER (month <= month_start) AS closing_units
    FROM months JOIN moves USING (fund_id)
    GROUP BY fund_id, month_start
)
SELECT fund_id, month_start, coalesce(COLUMNS('_units$'), 0)::DECIMAL(28,4) FROM totals
