WITH entries AS (
    SELECT o.account_id, s.stock_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE o.account_id IS NOT NULL
), snapshots AS (
    SELECT * FROM entries
    WHERE stock_date BETWEEN DATE '2024-12-01' AND DATE '2025-02-18'
    QUALIFY stock_id = max(stock_id) OVER (PARTITION BY account_id)
), contacts AS (
    SELECT DISTINCT coalesce(investor_name, institution_name) AS name, client_code, mobile, email
    FROM snapshots JOIN accounts USING (account_id) JOIN investors USING (investor_id)
    WHERE remaining_units > 0 AND lower(rtrim(status, ' ')) = 'approved'
      AND registered_on BETWEEN DATE '2024-12-01' AND DATE '2025-02-18'
)
SELECT coalesce(nullif(name, ''), 'N/A') AS client_name,
       coalesce(nullif(client_code, ''), 'N/A') AS client_code,
       coalesce(nullif(mobile, ''), 'N/A') AS mobile,
       coalesce(nullif(email, ''), 'N/A') AS email
FROM contacts
