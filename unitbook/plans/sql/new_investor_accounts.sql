SELECT account_id, investor_id, client_code, opened_on,
       EXISTS (SELECT 1 FROM unit_orders o
               WHERE o.account_id = a.account_id AND lower(rtrim(o.status, ' ')) = 'approved')
           AS has_approved_order
FROM accounts a LEFT JOIN investors USING (investor_id)
WHERE opened_on BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
  AND NOT EXISTS (SELECT 1 FROM accounts b
                  WHERE b.investor_id = a.investor_id AND b.opened_on < DATE '2024-12-01')
