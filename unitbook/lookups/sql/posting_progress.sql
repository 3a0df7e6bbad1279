SELECT fund_id, max(business_date) AS last_date, max(stock_id) AS last_stock_id
FROM unit_stock GROUP BY fund_id
