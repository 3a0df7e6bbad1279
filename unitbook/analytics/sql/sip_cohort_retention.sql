WITH purchases AS (
    SELECT order_id, account_id, business_date, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved' AND lower(rtrim(kind, ' ')) = 'sell'
      AND lower(rtrim(settlement, ' ')) = 'h'
), paid AS (
    SELECT account_id, business_date,
           date_trunc('month', min(business_date) OVER (PARTITION BY account_id))::DATE
               AS cohort_month
    FROM purchases JOIN accounts USING (account_id)
    WHERE plan_type_id = 1 AND business_date <= DATE '2025-03-31'
), ages AS (
    SELECT cohort_month, count(DISTINCT account_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-03-01')))::INT
               AS months_since
    FROM paid GROUP BY cohort_month
)
SELECT a.cohort_month, months_since, cohort_size, count(DISTINCT account_id) AS paying_accounts,
       count(DISTINCT account_id) / cohort_size AS retention
FROM ages a
LEFT JOIN paid p ON p.cohort_month = a.cohort_month
                AND date_diff('month', p.cohort_month, business_date) = months_since
GROUP BY a.cohort_month, months_since, cohort_size
