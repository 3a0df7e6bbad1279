SELECT investor_id, (2025 - year(birth_date) - (dayofyear(birth_date) > 1)::INT)::INT AS age
FROM investors
