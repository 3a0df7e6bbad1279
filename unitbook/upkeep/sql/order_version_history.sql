WITH changes AS (
    SELECT DISTINCT order_id, change_id, changed_at, change_type = 'delete' AS deleted,
           CASE WHEN change_type <> 'delete' THEN lower(rtrim(status, ' ')) END AS status,
           CASE WHEN change_type <> 'delete' THEN lower(rtrim(settlement, ' ')) END AS settlement,
           CASE WHEN change_type <> 'delete' THEN amount END AS amount
    FROM order_changes
), openings AS (
    SELECT * FROM changes
    WINDOW w AS (PARTITION BY order_id ORDER BY change_id)
    QUALIFY deleted IS DISTINCT FROM lag(deleted) OVER w
         OR status IS DISTINCT FROM lag(status) OVER w
         OR settlement IS DISTINCT FROM lag(settlement) OVER w
         OR amount IS DISTINCT FROM lag(amount) OVER w
)
SELECT order_id, (row_number() OVER w)::INT AS version_no, deleted, status, settlement, amount,
       changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
FROM openings
WINDOW w AS (PARTITION BY order_id ORDER BY change_id)
