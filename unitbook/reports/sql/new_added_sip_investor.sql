WITH started AS (
    SELECT account_id FROM cash_txns
    GROUP BY account_id
    HAVING count(*) = count(business_date)
       AND min(business_date) BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
)
SELECT count(*) AS new_added_sip_investor
FROM started JOIN accounts USING (account_id) JOIN investors USING (investor_id)
WHERE plan_type_id = 1 AND account_id IN (SELECT account_id FROM unit_orders)
