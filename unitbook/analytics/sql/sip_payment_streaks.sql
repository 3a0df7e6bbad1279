WITH purchases AS (
    SELECT order_id, account_id, business_date, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved' AND lower(rtrim(kind, ' ')) = 'sell'
      AND lower(rtrim(settlement, ' ')) = 'h'
), paid AS (
    SELECT account_id, date_trunc('month', business_date)::DATE AS month, sum(amount) AS amount
    FROM purchases JOIN accounts USING (account_id)
    WHERE plan_type_id = 1 AND business_date IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('month', lag(month) OVER w, month) - 1 AS missed_before,
           date_diff('month', month, lead(month) OVER w) - 1 AS missed_after
    FROM paid
    WINDOW w AS (PARTITION BY account_id ORDER BY month)
), streaks AS (
    SELECT *, count(*) FILTER (missed_before > 0)
                  OVER (PARTITION BY account_id ORDER BY month) AS streak
    FROM gaps
)
SELECT account_id, min(month) AS first_month, max(month) AS last_month,
       count(*)::INT AS months_paid, coalesce(sum(amount), 0)::DECIMAL(28,2) AS paid_amount,
       last(missed_after ORDER BY month)::INT AS months_missed_after
FROM streaks GROUP BY account_id, streak
