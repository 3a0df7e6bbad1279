SELECT fund_id, business_date + days_on::INT AS window_end, count(*) AS order_count,
       sum(amount)::DECIMAL(28,2) AS surrender_amount, max(amount) AS largest_amount
FROM unit_orders JOIN accounts USING (account_id), range(7) AS t(days_on)
WHERE lower(rtrim(status, ' ')) = 'approved' AND lower(rtrim(kind, ' ')) = 'surr'
  AND fund_id IS NOT NULL AND business_date IS NOT NULL
GROUP BY fund_id, window_end
