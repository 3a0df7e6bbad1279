WITH dealt AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved'
      AND (lower(rtrim(kind, ' ')) = 'surr'
           OR (lower(rtrim(kind, ' ')) = 'sell' AND lower(rtrim(settlement, ' ')) = 'h'))
), daily AS (
    SELECT fund_id, business_date AS day, kind, sum(amount) AS amount
    FROM dealt JOIN accounts USING (account_id) GROUP BY ALL
), totals AS (
    SELECT f.fund_id, business_date,
           coalesce(sum(amount) FILTER (kind = 'sell' AND months_ago = 0), 0) AS sold,
           coalesce(sum(amount) FILTER (kind = 'surr' AND months_ago = 0), 0) AS surrendered,
           coalesce(sum(CASE kind WHEN 'sell' THEN amount ELSE -amount END)
                    FILTER (months_ago = 1), 0) AS previous
    FROM funds f CROSS JOIN business_days
    LEFT JOIN (SELECT *, date_diff('month', day, business_date) AS months_ago
               FROM daily JOIN business_days ON dayofmonth(day) <= dayofmonth(business_date)
               WHERE day BETWEEN business_date - 62 AND business_date)
        USING (fund_id, business_date)
    GROUP BY f.fund_id, business_date
)
SELECT fund_id, business_date, sold::DECIMAL(28,2) AS sell_amount,
       surrendered::DECIMAL(28,2) AS surrender_amount,
       (sold - surrendered)::DECIMAL(28,2) AS net_amount,
       previous::DECIMAL(28,2) AS previous_net_amount
FROM totals
