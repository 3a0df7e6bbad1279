SELECT account_id, reg_no,
       (sum(amount) FILTER (lower(rtrim(kind, ' ')) <> 'surr'))::DECIMAL(28,2) AS total_investment,
       count(*) FILTER (lower(rtrim(kind, ' ')) = 'surr') AS surr_frequency
FROM accounts LEFT JOIN unit_orders USING (account_id)
GROUP BY account_id, reg_no
