WITH normalised_orders AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount,
           lower(rtrim(status, ' ')) AS status, lower(rtrim(settlement, ' ')) AS settlement
    FROM unit_orders
), sales AS (
    SELECT date_trunc('month', opened_on)::DATE AS month_start, user_id, user_name,
           count(*) AS conversion, sum(amount)::DECIMAL(28,2) AS total_amount
    FROM normalised_orders o JOIN accounts USING (account_id) JOIN investors USING (investor_id)
    JOIN managers ON user_id = agent_id
    WHERE o.status = 'approved' AND kind = 'sell' AND plan_type_id = 1 AND opened_on IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY month_start
                           ORDER BY conversion DESC, total_amount DESC NULLS LAST)::INT
                  AS month_rank
    FROM sales
)
SELECT r.*, p.month_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.user_id = r.user_id AND p.month_start = r.month_start - INTERVAL 1 MONTH
