WITH named AS (
    SELECT *, coalesce(investor_name, institution_name) AS name,
           row_number() OVER (ORDER BY registered_on NULLS FIRST, investor_id) AS recency
    FROM investors WHERE trim(client_code, ' ') <> ''
)
SELECT client_code, count(*) AS investor_count, min(investor_id) AS first_investor_id,
       min(registered_on) AS first_registered_on,
       arg_max(name, recency) FILTER (trim(name, ' ') <> '') AS client_name,
       arg_max(mobile, recency) FILTER (trim(mobile, ' ') <> '') AS mobile,
       arg_max(email, recency) FILTER (trim(email, ' ') <> '') AS email,
       arg_max(mailing_address, recency) FILTER (trim(mailing_address, ' ') <> '')
           AS mailing_address
FROM named GROUP BY client_code
