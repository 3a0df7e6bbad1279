WITH dealt AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved'
      AND (lower(rtrim(kind, ' ')) = 'surr'
           OR (lower(rtrim(kind, ' ')) = 'sell' AND lower(rtrim(settlement, ' ')) = 'h'))
), labelled AS (
    SELECT fund_id, CASE WHEN plan_type_id = 1 THEN 'SIP' ELSE 'NON-SIP' END AS plan_label,
           date_trunc('month', business_date)::DATE AS month_start, investor_id,
           coalesce(CASE kind WHEN 'sell' THEN amount END, 0) AS sold,
           coalesce(CASE kind WHEN 'surr' THEN amount END, 0) AS surrendered
    FROM dealt JOIN accounts USING (account_id) WHERE business_date IS NOT NULL
)
SELECT (grouping(fund_id) + grouping(plan_label) + grouping(month_start))::INT AS total_level,
       fund_id, plan_label, month_start, count(DISTINCT investor_id) AS investor_count,
       sum(sold)::DECIMAL(28,2) AS sell_amount, sum(surrendered)::DECIMAL(28,2) AS surrender_amount,
       (sum(sold) - sum(surrendered))::DECIMAL(28,2) AS net_amount
FROM labelled
GROUP BY ROLLUP (fund_id, plan_label, month_start) HAVING count(*) > 0
