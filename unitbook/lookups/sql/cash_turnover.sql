SELECT sum(amount)::DECIMAL(28,2) AS turnover FROM cash_txns
