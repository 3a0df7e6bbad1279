WITH first_txns AS (
    SELECT * FROM cash_txns
    QUALIFY row_number() OVER (PARTITION BY account_id
                               ORDER BY business_date NULLS FIRST, txn_id) = 1
)
SELECT date_trunc('month', business_date)::DATE AS month_start, count(*) AS new_sip_accounts,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS first_amount
FROM first_txns JOIN accounts USING (account_id) JOIN investors USING (investor_id)
WHERE plan_type_id = 1 AND business_date IS NOT NULL
  AND account_id IN (SELECT account_id FROM unit_orders)
GROUP BY month_start
