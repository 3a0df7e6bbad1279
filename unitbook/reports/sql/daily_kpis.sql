WITH periods AS (
    SELECT date_trunc('month', max(business_date))::DATE AS first_day,
           max(business_date) AS last_day
    FROM business_days WHERE business_date < DATE '2025-01-01'
), normalised_orders AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount,
           lower(rtrim(status, ' ')) AS status, lower(rtrim(settlement, ' ')) AS settlement
    FROM unit_orders
), entries AS (
    SELECT o.account_id, s.stock_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE o.account_id IS NOT NULL
), owned AS (
    SELECT a.*, i.client_code, i.registered_on, lower(rtrim(i.status, ' ')) = 'approved' AS approved
    FROM accounts a JOIN investors i USING (investor_id)
), holding AS (
    SELECT last_day, count(DISTINCT investor_id) AS investors,
           count(*) FILTER (plan_type_id = 1) AS plans
    FROM (SELECT last_day, max(stock_id) AS stock_id
          FROM periods JOIN entries ON stock_date <= last_day GROUP BY last_day, account_id)
    JOIN entries USING (stock_id) JOIN owned USING (account_id)
    WHERE remaining_units > 0 AND approved AND registered_on <= last_day
    GROUP BY last_day
), new_clients AS (
    SELECT last_day, count(DISTINCT client_code) AS n
    FROM periods p JOIN owned a ON a.opened_on BETWEEN first_day AND last_day
    WHERE account_id IN (SELECT account_id FROM normalised_orders WHERE status = 'approved')
      AND NOT EXISTS (SELECT 1 FROM accounts b
                      WHERE b.investor_id = a.investor_id AND b.opened_on < p.first_day)
    GROUP BY last_day
), first_txns AS (
    SELECT account_id, business_date FROM cash_txns
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY business_date NULLS FIRST) = 1
), new_plans AS (
    SELECT last_day, count(*) AS n
    FROM owned JOIN first_txns USING (account_id)
    JOIN periods ON business_date BETWEEN first_day AND last_day
    WHERE plan_type_id = 1 AND account_id IN (SELECT account_id FROM unit_orders)
    GROUP BY last_day
), nets AS (
    SELECT account_id,
           sum(CASE WHEN lower(rtrim(kind, ' ')) = 'sell' THEN units ELSE 0 END)
           - sum(CASE WHEN lower(rtrim(kind, ' ')) = 'surr' THEN units ELSE 0 END) AS net
    FROM unit_orders WHERE account_id IS NOT NULL GROUP BY account_id
), lost_clients AS (
    SELECT last_day, count(client_code) AS n
    FROM (SELECT last_day, client_code
          FROM owned JOIN nets USING (account_id) JOIN entries USING (account_id)
          JOIN periods ON stock_date BETWEEN first_day AND last_day
          WHERE approved
          GROUP BY last_day, client_code HAVING bool_or(net = 0) AND NOT bool_or(net > 0))
    GROUP BY last_day
), dealing_plans AS (
    SELECT DISTINCT last_day, account_id
    FROM owned JOIN unit_orders USING (account_id)
    JOIN periods ON business_date BETWEEN first_day AND last_day
    WHERE plan_type_id = 1 AND order_id IN (SELECT order_id FROM unit_stock)
), lost_plans AS (
    SELECT last_day, count(*) AS n
    FROM (SELECT last_day
          FROM dealing_plans JOIN normalised_orders USING (account_id)
          WHERE business_date <= last_day
          GROUP BY last_day, account_id
          HAVING sum(CASE WHEN kind IN ('sell', 'div') THEN units ELSE 0 END)
                 - sum(CASE WHEN kind = 'surr' THEN units ELSE 0 END) = 0)
    GROUP BY last_day
), money AS (
    SELECT last_day, sum(amount) FILTER (kind = 'sell' AND settlement = 'h') AS sold,
           sum(amount) FILTER (kind = 'surr') AS surrendered
    FROM periods JOIN normalised_orders ON business_date BETWEEN first_day AND last_day
    WHERE status = 'approved'
    GROUP BY last_day
), figures AS (
    SELECT last_day AS period_end,
           coalesce(holding.investors, 0) AS total_investor,
           coalesce(holding.plans, 0) AS total_sip_investor,
           coalesce(new_clients.n, 0) AS new_added_investor,
           coalesce(new_plans.n, 0) AS new_added_sip_investor,
           coalesce(lost_clients.n, 0) AS no_of_full_surrender_investor,
           coalesce(lost_plans.n, 0) AS no_of_full_surrender_sip_investor,
           coalesce(sold, 0)::DECIMAL(28,2) AS total_sell_amount,
           coalesce(surrendered, 0)::DECIMAL(28,2) AS total_surrender_amount
    FROM periods
    LEFT JOIN holding USING (last_day) LEFT JOIN new_clients USING (last_day)
    LEFT JOIN new_plans USING (last_day) LEFT JOIN lost_clients USING (last_day)
    LEFT JOIN lost_plans USING (last_day) LEFT JOIN money USING (last_day)
)
SELECT * EXCLUDE (period_end) FROM figures
