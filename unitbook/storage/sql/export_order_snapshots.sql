SELECT last_day(business_date) AS report_date, count(*) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
FROM unit_orders
WHERE business_date IS NOT NULL
  AND (last_day(business_date) <> DATE '2024-12-31' OR lower(rtrim(status, ' ')) = 'approved')
GROUP BY ALL
