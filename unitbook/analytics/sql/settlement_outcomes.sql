WITH normalised_orders AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount,
           lower(rtrim(status, ' ')) AS status, lower(rtrim(settlement, ' ')) AS settlement
    FROM unit_orders
), sells AS (
    SELECT fund_id, date_trunc('month', business_date)::DATE AS month_start, amount,
           coalesce(status = 'approved', false) AS approved, coalesce(settlement, '') AS settlement
    FROM normalised_orders LEFT JOIN accounts USING (account_id)
    WHERE kind = 'sell' AND business_date IS NOT NULL
), totals AS (
    SELECT fund_id, month_start, count(*) AS order_count,
           sum(amount) FILTER (approved AND settlement = 'h') AS honoured_amount,
           sum(amount) FILTER (approved AND settlement = 'd') AS dishonoured_amount,
           sum(amount) FILTER (approved AND settlement = 'c') AS cancelled_amount,
           sum(amount) FILTER (approved AND settlement NOT IN ('h', 'd', 'c')) AS unsettled_amount,
           sum(amount) FILTER (NOT approved) AS unapproved_amount,
           avg((settlement = 'd')::INT) FILTER (approved AND settlement IN ('h', 'd')) AS rate
    FROM sells GROUP BY fund_id, month_start
)
SELECT fund_id, month_start, order_count, coalesce(COLUMNS('_amount$'), 0)::DECIMAL(28,2),
       rate AS dishonour_rate
FROM totals
