SELECT date_trunc('month', opened_on)::DATE AS month_start, count(*) AS accounts_opened
FROM accounts GROUP BY month_start
