SELECT * FROM accounts
WHERE account_id IN (
    SELECT account_id FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved' AND lower(rtrim(kind, ' ')) = 'surr'
      AND business_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
)
