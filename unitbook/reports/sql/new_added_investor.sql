SELECT count(DISTINCT client_code) AS new_added_investor
FROM accounts a JOIN investors USING (investor_id) JOIN unit_orders o USING (account_id)
WHERE opened_on BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
  AND lower(rtrim(o.status, ' ')) = 'approved'
  AND NOT EXISTS (SELECT 1 FROM accounts b
                  WHERE b.investor_id = a.investor_id AND b.opened_on < DATE '2024-12-01')
