WITH coded AS (
    SELECT account_id, opened_on, client_code FROM accounts LEFT JOIN investors USING (investor_id)
), earlier AS (
    SELECT client_code FROM coded WHERE opened_on < DATE '2024-12-01'
)
SELECT account_id, client_code, client_code NOT IN (SELECT client_code FROM earlier) AS is_new,
       NOT EXISTS (SELECT 1 FROM earlier e WHERE e.client_code = c.client_code) AS unmatched
FROM coded c WHERE opened_on BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
