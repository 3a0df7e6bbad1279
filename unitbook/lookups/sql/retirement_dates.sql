SELECT investor_id, (birth_date + INTERVAL 65 YEAR)::DATE AS retires_on FROM investors
