SELECT * FROM cash_txns WHERE business_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
